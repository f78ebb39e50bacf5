SELECT window_start, window_end, date, messages, num_bikes_available FROM topic_totals
