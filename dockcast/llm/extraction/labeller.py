"""Train the block labeller and use it to extract main text (based on Leonhardt et al. 2020).

A page is represented as a sequence of leaf blocks, each encoded by its tag path and hashed words. A
bidirectional LSTM processes the whole sequence, so every block is classified in its page context.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.llm.arrays import slice_by_size
from dockcast.llm.extraction.blocks import Block, extract_leaf_blocks
from dockcast.llm.extraction.examples import (
    LabelledPage,
    LayoutGenerator,
    labelled_by_markup,
)
from dockcast.llm.extraction.features import vectorize_blocks, build_vocabulary
from dockcast.llm.extraction.network import Weights, predict_proba, train
from dockcast.llm.frames import to_utf8_bytes, with_struct_fields

_BYTES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Training data limits and hyperparameters for the labeller.

    Up to ``sample_pages`` pages of at most ``max_page_bytes`` each are sampled by hash and
    collected. Those with at most ``max_page_blocks`` blocks are used for training. These limits
    apply to training only: extraction processes every page in full.
    """

    sample_pages: int = 200
    max_page_bytes: int = 256 << 10
    max_page_blocks: int = 500
    layouts: int = 1200
    path_tokens: int = 256
    steps: int = 300
    seed: int = 0


@dataclass(frozen=True)
class Labeller:
    """A trained network and its path token vocabulary."""

    vocabulary: dict[str, int]
    weights: Weights

    def label(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """Return a boolean mask of the main text blocks for each page."""
        lengths = np.array(list(map(len, pages)))
        probabilities = predict_proba(
            self.weights, vectorize_blocks(pages, self.vocabulary), lengths
        )
        return np.split(probabilities > 0.5, np.cumsum(lengths)[:-1])


def fit_labeller(
    examples: list[LabelledPage], config: TrainingConfig | None = None
) -> Labeller:
    """Fit a labeller on labelled pages, each of which must have at least one block."""
    config = config or TrainingConfig()
    pages = [page for page, _ in examples]
    vocabulary = build_vocabulary(pages, config.path_tokens)
    vectors = np.vstack(list(vectorize_blocks(pages, vocabulary)))
    sequences = np.split(vectors, np.cumsum(list(map(len, pages)))[:-1])
    labels = [np.array(labels, np.float32) for _, labels in examples]
    return Labeller(vocabulary, train(sequences, labels, config.steps, config.seed))


def train_labeller(
    pages: DataFrame, config: TrainingConfig | None = None, html_column: str = "html"
) -> Labeller:
    """Train on a weakly labelled sample of ``pages`` and on synthetic layouts built from its text.

    Training is deterministic for the same pages. If there are none, layouts use placeholder text.
    """
    config = config or TrainingConfig()
    html = pages.select(to_utf8_bytes(html_column).alias("html"))
    eligible = html.filter(F.length("html").between(1, config.max_page_bytes))
    # Sample from the distinct hashes so that duplicate pages cannot dominate the sample.
    hashed = eligible.withColumn("hash", F.xxhash64("html"))
    sampled_hashes = (
        hashed.select("hash").distinct().orderBy("hash").limit(config.sample_pages)
    )
    sample = (
        hashed.join(F.broadcast(sampled_hashes), "hash")
        .dropDuplicates(["hash"])
        .collect()
    )
    parsed = [
        extract_leaf_blocks(row.html.decode(errors="replace")) for row in sorted(sample)
    ]
    words = [word for page in parsed for block in page for word in block.text.split()]
    generator = LayoutGenerator(
        words or "lorem ipsum dolor sit amet".split(), config.seed
    )
    synthetic = [generator.example() for _ in range(config.layouts)]
    short_pages = (page for page in parsed if len(page) <= config.max_page_blocks)
    return fit_labeller(
        [*filter(None, map(labelled_by_markup, short_pages)), *synthetic], config
    )


def _iter_main_texts(
    labeller: Labeller, html: pa.Array
) -> Iterator[tuple[str, int, int]]:
    for chunk in slice_by_size(pc.binary_length(html).to_numpy(), _BYTES_PER_BATCH):
        pages = [
            extract_leaf_blocks(page.decode(errors="replace"))
            for page in html[chunk].to_pylist()
        ]
        for page, is_main in zip(pages, labeller.label(pages), strict=True):
            yield "\n".join(block.text for block in compress(page, is_main)), len(
                page
            ), is_main.sum()


def extract_main_text(
    pages: DataFrame, labeller: Labeller, html_column: str = "html"
) -> DataFrame:
    """Add each page's main ``text``, ``n_blocks`` and ``n_main_blocks`` without a shuffle.

    Blocks labelled as main text are joined with newlines in page order. Null or empty pages, and
    pages with no main text, produce an empty string. Long pages are not truncated, and malformed
    HTML is parsed on a best-effort basis. Duplicate rows get identical results, and an empty input
    produces no rows. The three output columns overwrite any with the same names, and all other
    columns are preserved.
    """
    return_type = pa.struct(
        {"text": pa.string(), "n_blocks": pa.int64(), "n_main_blocks": pa.int64()}
    )

    @F.arrow_udf("text string, n_blocks long, n_main_blocks long")
    def main_text(html: pa.Array) -> pa.Array:
        return pa.array(list(_iter_main_texts(labeller, html)), return_type)

    return with_struct_fields(pages, main_text(to_utf8_bytes(html_column)))
