"""Training data pipeline: filter, deduplicate, decontaminate, pseudonymise and mix a raw corpus.

Each stage takes the SparkSession, the previous stage's output and the corpus directory. All stages
except the last preserve their input columns, including extra ones, and all return empty output for
empty input. See the underlying operators for how nulls, ties and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.llm import tables
from dockcast.llm.decontamination import drop_contaminated
from dockcast.llm.frames import stored
from dockcast.llm.mixing import mix_sources
from dockcast.llm.pseudonyms import pseudonymise
from dockcast.llm.quality import drop_low_quality
from dockcast.llm.queries import get_pseudonym_secret, fit_quality_rules
from dockcast.llm.simhash import drop_near_duplicates


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short, repetitive and incompressible texts. Duplicates pass or fail together."""
    return drop_low_quality(docs, fit_quality_rules(spark, docs, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates by SimHash, keeping one row per group (the smallest id)."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item from ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, tables.read_benchmark(spark, sf_dir))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymise PII and recompute ``n_chars`` (null for null text). No rows are dropped."""
    pseudonymised_df = pseudonymise(docs, get_pseudonym_secret(spark))
    return pseudonymised_df.withColumn("n_chars", F.length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, numbering repeats in ``copy``. Drop zero-word texts."""
    return mix_sources(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("pii", replace_personal_data),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result as Parquet."""
    docs = tables.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
