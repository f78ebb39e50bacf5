SELECT window_start, window_end, date, num_bikes_available FROM topic_totals
