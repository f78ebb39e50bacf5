"""Remove repeated windows from documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from dockcast.llm.frames import document_key, unique_column_name, stored, to_utf8_bytes
from dockcast.llm.repeats.passages import WindowConfig
from dockcast.llm.repeats.units import merge_spans

_MAX_POSITION = 2**31 - 1
_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "kept": pa.binary(),
        "length": pa.int64(),
        "n_removed": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})),
    }
)


def _remove_spans(
    data: bytes, first: np.ndarray, stop: np.ndarray, config: WindowConfig
) -> tuple:
    text = config.units(data)
    if not len(first) or len(text) < config.width:
        return data, len(text), 0, []
    spans = merge_spans(first, np.minimum(stop + config.width - 1, len(text)))
    return (
        text.without(spans),
        len(text),
        np.diff(spans).sum(),
        list(map(tuple, spans.tolist())),
    )


def remove_repeated_spans(
    docs: DataFrame,
    repeats: DataFrame,
    duplicates: DataFrame,
    config: WindowConfig,
    id_column: str,
    text_column: str,
    result_column: str,
) -> DataFrame:
    """Add a struct column of ``kept`` bytes, original ``length``, ``n_removed`` and removed ``spans``.

    ``repeats`` holds ``[first, stop)`` ranges of window starts for each ``doc``. All windows of a
    document in ``duplicates`` count as repeated. Overlapping and adjacent windows are merged into
    one span.
    """

    @F.arrow_udf(from_arrow_type(_REMOVAL_RESULT_TYPE))
    def remove_repeats(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        first, stop = (
            field.to_numpy().astype(np.int64) for field in ranges.flatten().flatten()
        )
        ends = np.cumsum(ranges.value_lengths().fill_null(0)).tolist()
        rows = zip(texts, map(slice, [0, *ends], ends), strict=True)
        return pa.array(
            [
                _remove_spans(text.as_py(), first[idx], stop[idx], config)
                for text, idx in rows
            ],
            _REMOVAL_RESULT_TYPE,
        )

    key_column = unique_column_name(docs, "key")
    ranges_column = unique_column_name(docs, "ranges")
    full_text_ranges = duplicates.select(
        "doc", F.lit(0).alias("first"), F.lit(_MAX_POSITION).alias("stop")
    )
    ranges_by_doc = (
        repeats.select("doc", "first", "stop")
        .union(full_text_ranges)
        .groupBy(F.col("doc").alias(key_column))
        .agg(
            F.sort_array(F.collect_list(F.struct("first", "stop"))).alias(ranges_column)
        )
    )
    return (
        docs.withColumn(key_column, document_key(id_column, text_column))
        .join(stored(ranges_by_doc, "repeats"), key_column, "left")
        .withColumn(
            result_column,
            remove_repeats(to_utf8_bytes(text_column), F.col(ranges_column)),
        )
        .drop(key_column, ranges_column)
    )
