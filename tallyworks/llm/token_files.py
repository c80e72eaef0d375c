"""Flat token files: little-endian ids, a separator id after each document, and no index.

Token counting splits the files into fixed-size blocks, so one huge file parallelizes as well as
many small ones. Each block is searched for separators independently. A prefix scan over per-block
summaries then gives each block the number of preceding documents and its first document's offset.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks.llm.arrays import iter_chunks
from tallyworks.llm.runtime import configure_session, text_or_empty
from tallyworks.llm.tokenizing import ENCODING_CHUNK_BYTES, Vocabulary
from tallyworks.session import get_shuffle_partitions
from tallyworks.sources.scratch import materialize

_BLOCK_SCHEMA = "file string, first long, file_tokens long, separators array<long>"


@dataclass(frozen=True)
class TokenFormat:
    """Token file layout: the document separator id and the number of bytes per id."""

    separator: int
    width: int = 2

    @classmethod
    def of(
        cls, vocabulary: Vocabulary, end_token: str = "<|endoftext|>"
    ) -> "TokenFormat":
        separator = vocabulary.id_of(end_token)
        if separator is None:
            raise ValueError(f"{vocabulary.path} has no token {end_token}")
        return cls(separator, vocabulary.id_type.itemsize)

    @property
    def id_type(self) -> np.dtype:
        return np.dtype(f"<u{self.width}")


def write_token_files(
    docs: DataFrame, path: str, vocabulary: Vocabulary, layout: TokenFormat
) -> None:
    """Tokenize `text` and append one file per partition to directory `path`, preserving row order.

    Null text is written as an empty document. A literal separator token in a text is encoded as
    plain text, so it does not split the document.
    """
    vocabulary = Vocabulary(vocabulary.path, specials_as_text=True)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids in map(
                vocabulary.encode, iter_chunks(batch["text"], ENCODING_CHUNK_BYTES)
            ):
                output_ids = ids.with_values(
                    ids.values.astype(layout.id_type, copy=False)
                )
                yield pa.record_batch({"ids": output_ids.to_arrow()})

    # Spark's text writer passes bytes through unchanged, and ends each row with the separator.
    configure_session(docs.sparkSession)
    line_sep = layout.separator.to_bytes(layout.width, "little").decode("latin-1")
    (
        docs.select(text_or_empty("text").alias("text"))
        .mapInArrow(encode, "ids binary")
        .select(F.col("ids").cast("string"))
        .write.mode("append")
        .options(encoding="ISO-8859-1", lineSep=line_sep, compression="none")
        .text(path)
    )


def count_tokens(
    spark: SparkSession, path: str, layout: TokenFormat, block_tokens: int = 1 << 22
) -> DataFrame:
    """Count the tokens of each document in the token files at `path`.

    Each row has the `file`, the zero-based `document` index within it, the `start` token offset,
    and `n_tokens`, excluding the separator. Consecutive separators delimit an empty document.
    Tokens after a file's last separator form a document with `terminated` set to false. An empty
    file yields no rows, and a file that ends partway through an id fails the job.

    Spark has no reader for byte ranges, so tasks open the files through Arrow's file systems
    (mounted directories, HDFS, S3, GCS and Azure).
    """
    configure_session(spark)
    blocks = _plan_blocks(spark, path, layout.width, block_tokens)
    find_separators = partial(
        _find_separators, layout=layout, block_tokens=block_tokens
    )
    blocks = materialize(
        blocks.mapInArrow(find_separators, _BLOCK_SCHEMA), "separators"
    )

    preceding = (
        Window.partitionBy("file")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = blocks.select(
        "file",
        "first",
        F.coalesce(F.sum(F.size("separators")).over(preceding), F.lit(0)).alias(
            "documents_before"
        ),
        F.max(F.array_max("separators")).over(preceding).alias("separator_before"),
    )

    # Treat EOF as the end of a trailing document, which is kept only if it is non-empty.
    is_last_block = F.col("first") + block_tokens >= F.col("file_tokens")
    ends = F.when(is_last_block, F.array_append("separators", F.col("file_tokens")))
    previous_separator = F.get("separators", F.col("index") - 1)
    start = F.coalesce(previous_separator, "separator_before", F.lit(-1)) + 1
    return (
        blocks.join(block_offsets, ["file", "first"])
        .select("*", F.posexplode(F.coalesce(ends, "separators")).alias("index", "end"))
        .select(
            "file",
            (F.col("documents_before") + F.col("index")).alias("document"),
            start.alias("start"),
            (F.col("end") - start).alias("n_tokens"),
            (F.col("end") < F.col("file_tokens")).alias("terminated"),
        )
        .filter(F.col("terminated") | (F.col("n_tokens") > 0))
    )


def _plan_blocks(
    spark: SparkSession, path: str, width: int, block_tokens: int
) -> DataFrame:
    """Compute each block's `first` token offset from file metadata alone and repartition evenly."""
    file = F.col("_metadata.file_path")
    size = F.col("length")
    size_error = F.raise_error(
        F.concat(file, F.lit(f" is no whole number of {width}-byte ids"))
    )
    num_tokens = F.when(
        size % width == 0, F.call_function("div", size, F.lit(width))
    ).otherwise(size_error)
    block_starts = F.sequence(F.lit(0), F.col("file_tokens") - 1, F.lit(block_tokens))
    return (
        spark.read.format("binaryFile")
        .load(path)
        .filter(size > 0)
        .select(file.alias("file"), num_tokens.alias("file_tokens"))
        .select("file", F.explode(block_starts).alias("first"), "file_tokens")
        .repartition(get_shuffle_partitions(spark), "file", "first")
    )


def _find_separators(
    batches: Iterator[pa.RecordBatch], layout: TokenFormat, block_tokens: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index, block in enumerate(batch.to_pylist()):
            num_tokens = min(block_tokens, block["file_tokens"] - block["first"])
            file_system, file_path = FileSystem.from_uri(
                quote(block["file"], safe="%/:@")
            )
            with file_system.open_input_file(file_path) as file:
                data = file.read_at(
                    num_tokens * layout.width, block["first"] * layout.width
                )
            ids = np.frombuffer(data, layout.id_type, num_tokens)
            offsets = np.flatnonzero(ids == layout.separator) + block["first"]
            separators = pa.array([offsets], pa.list_(pa.int64()))
            yield batch[index : index + 1].append_column("separators", separators)
