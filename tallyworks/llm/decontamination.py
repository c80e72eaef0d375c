"""Benchmark contamination detection using a set containment join with prefix filtering.

Each window of a benchmark item is a set of word shingles, ordered by corpus frequency. A document
can contain the window only if it contains every shingle, so the rarest shingle is a sufficient
prefix and serves as the join key. Length and position filters then prune candidates where the
window cannot fit, and the remaining candidates are verified word by word.

The corpus is scanned once and never shuffled. A fixed-size Bloom filter over the benchmark shingles
selects the few candidate passages. It has no false negatives, and the join removes its false
positives, so results are exact for a benchmark of any size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm import spans
from tallyworks.llm.arrays import gather
from tallyworks.llm.runtime import map_texts, configure_session, text_or_empty
from tallyworks.llm.words import Words, sliding_hashes, split_words
from tallyworks.sources.scratch import materialize

SHINGLE_WORDS = 5

_SCAN_SCHEMA = "n_words long, passages array<struct<start: long, text: string>>"


@dataclass(frozen=True)
class _ShingleBloomFilter:
    """Single-hash Bloom filter over benchmark shingles, with their distinct sizes in words."""

    bits: np.ndarray
    sizes: list[int]

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        indices = _bit_indices(hashes, 64 * len(self.bits))
        return self.bits[indices >> 6] >> (indices & 63) & 1 == 1


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, sieve_bits: int = 1 << 26
) -> DataFrame:
    """Find windows of `benchmark` (`item_id`, `text`) in each row of `docs` (`doc_id`, `text`).

    A window is `window` consecutive words of an item, or the whole item if it is shorter; see the
    `words` module for tokenization. Returns `doc_id`, `n_words`, `hits` (merged ranges of word
    positions), `n_hit` (the matched word count) and the sorted, distinct `item_ids` as strings.

    Null text has no words, and an item without words has no windows. An item with a null id
    produces hits but is omitted from `item_ids`. Duplicate rows each get their own result.
    `sieve_bits` is the Bloom filter size and must be a power of two, at least 64. It only affects
    performance: allow about 100 bits per benchmark word.
    """
    if window < 1 or sieve_bits < 64 or sieve_bits.bit_count() != 1:
        raise ValueError(
            "window must be positive, and sieve_bits a power of two from 64 on"
        )
    configure_session(docs.sparkSession)
    items = benchmark.select(
        F.col("item_id").cast("string"),
        split_words(text_or_empty("text")).alias("words"),
    ).filter(F.size("words") > 0)
    item_windows = _explode_ngrams(items, window).select(
        "item_id", F.col("run").alias("window")
    )
    item_windows = materialize(item_windows.distinct(), "windows")
    windows = (
        item_windows.select("window")
        .distinct()
        .withColumn("words", F.split("window", " "))
    )
    window_shingles = _explode_ngrams(windows, SHINGLE_WORDS).select(
        "window", F.size("words").alias("size"), F.col("at").alias("offset"), "run"
    )
    window_shingles = materialize(window_shingles, "shingles")

    bloom_filter = _build_bloom_filter(window_shingles, sieve_bits)
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(bloom_filter)
    scan = map_texts(
        lambda texts: _find_candidate_passages(texts, broadcast_filter.value),
        "text",
        _SCAN_SCHEMA,
    )
    scanned_docs = docs.select("doc_id", scan.alias("scan")).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "scan.*"
    )
    scanned_docs = materialize(scanned_docs, "passages")

    matches = _find_window_matches(
        _corpus_shingles(scanned_docs, bloom_filter.sizes, window), window_shingles
    )
    window_spans = matches.groupBy("row", "window").agg(
        F.collect_list("span").alias("spans")
    )
    window_spans = materialize(window_spans, "occurrences")
    empty_spans = F.array().cast("array<struct<start: long, end: long>>")
    return (
        scanned_docs.select("row", F.struct("doc_id", "n_words").alias("doc"))
        .unionByName(window_spans.select("row", "spans"), allowMissingColumns=True)
        .unionByName(
            window_spans.join(item_windows, "window").select("row", "item_id"),
            allowMissingColumns=True,
        )
        .groupBy("row")
        .agg(
            F.max("doc").alias("doc"),
            F.coalesce(F.flatten(F.collect_list("spans")), empty_spans).alias("spans"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
        .select("doc.*", spans.merge_spans(F.col("spans")).alias("hits"), "item_ids")
        .withColumn("n_hit", _total_length(F.col("hits")))
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop rows whose `text` contains a benchmark window, leaving the rest unchanged.

    Each row is evaluated on its own text, even when ids are duplicated or null.
    """
    join_key = F.struct("doc_id", F.unhex(F.md5(text_or_empty("text"))).alias("digest"))
    contamination = find_contamination(
        docs.select(join_key.alias("doc_id"), "text"), benchmark, window
    )
    contaminated_keys = contamination.filter(F.col("n_hit") > 0).select(
        F.col("doc_id").alias("key")
    )
    keyed_docs = docs.select(join_key.alias("key"), F.struct("*").alias("row"))
    return keyed_docs.join(
        materialize(contaminated_keys.distinct(), "dirty"), "key", "left_anti"
    ).select("row.*")


def _explode_ngrams(df: DataFrame, size: int) -> DataFrame:
    """Explode `words` into n-grams (`run`) and offsets (`at`). Arrays under `size` yield one row."""
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - size, F.lit(0)))
    return df.withColumn("at", F.explode(starts)).withColumn(
        "run", _join_word_slice("words", F.col("at"), size)
    )


def _join_word_slice(words_col: str, start: Column, size: Column | int) -> Column:
    return F.array_join(F.slice(words_col, start + 1, size), " ")


def _total_length(ranges: Column) -> Column:
    return F.aggregate(
        ranges, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )


def _corpus_shingles(
    scanned_docs: DataFrame, sizes: list[int], window: int
) -> DataFrame:
    """Explode passages into shingles, each at word offset `lead` in its surrounding `context`."""
    offset, size = F.col("at"), F.col("shingle_size")
    context_offset = F.least(offset, window - size)
    return (
        scanned_docs.select("row", F.inline("passages"))
        .select("row", "start", F.split("text", " +").alias("words"))
        .withColumn("shingle_size", F.explode(F.lit(sizes).cast("array<int>")))
        .filter(F.size("words") >= size)
        .withColumn("at", F.explode(F.sequence(F.lit(0), F.size("words") - size)))
        .select(
            "row",
            (F.col("start") + offset).alias("position"),
            _join_word_slice("words", offset, size).alias("run"),
            context_offset.alias("lead"),
            F.slice(
                "words", offset - context_offset + 1, context_offset + window
            ).alias("context"),
        )
    )


def _find_window_matches(
    corpus_shingles: DataFrame, window_shingles: DataFrame
) -> DataFrame:
    """Join on each window's rarest shingle and return verified matches (`row`, `window`, `span`)."""
    frequencies = corpus_shingles.groupBy("run").agg(F.count("*").alias("frequency"))
    rarest_shingle = F.min(
        F.struct(F.zeroifnull("frequency").alias("frequency"), "run", "offset")
    )
    prefixes = (
        window_shingles.join(frequencies, "run", "left")
        .groupBy("window", "size")
        .agg(rarest_shingle.alias("rarest"))
        .filter(F.col("rarest.frequency") > 0)
        .select("window", "size", "rarest.run", "rarest.offset")
    )
    size = F.col("size")
    start_in_context = F.col("lead") - F.col("offset")
    is_long_enough = F.size("context") >= size
    is_in_bounds = (start_in_context >= 0) & (
        start_in_context + size <= F.size("context")
    )
    start = F.col("position") - F.col("offset")
    return (
        corpus_shingles.join(materialize(prefixes, "prefixes"), "run")
        .filter(
            F.when(
                is_long_enough & is_in_bounds,
                _join_word_slice("context", start_in_context, size) == F.col("window"),
            )
        )
        .select(
            "row", "window", F.struct(start.alias("start"), (start + size).alias("end"))
        )
        .toDF("row", "window", "span")
    )


def _build_bloom_filter(shingles: DataFrame, size: int) -> _ShingleBloomFilter:
    def hash_to_bit_indices(shingle_texts: pa.Array) -> pa.Array:
        word_hashes = Words.find(shingle_texts).hashes()
        hashes = np.zeros(len(word_hashes), np.uint64)
        for n_words in np.unique(word_hashes.lengths):
            rows = np.flatnonzero(word_hashes.lengths == n_words)
            hashes[rows] = sliding_hashes(word_hashes.values, n_words)[
                word_hashes.offsets[rows]
            ]
        return pa.array(_bit_indices(hashes, size))

    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (F.col("slot") % 64).cast("int")
    )
    bitset_words = (
        shingles.withColumn("slot", map_texts(hash_to_bit_indices, "run", "long"))
        .groupBy(F.shiftright("slot", 6).alias("word"))
        .agg(
            F.bit_or(bit_mask).alias("bits"),
            F.collect_set(F.least("size", F.lit(SHINGLE_WORDS))).alias("sizes"),
        )
        .toArrow()
    )
    bits = np.zeros(size // 64, np.int64)
    bits[bitset_words["word"].to_numpy()] = bitset_words["bits"].to_numpy()
    return _ShingleBloomFilter(
        bits,
        sorted(bitset_words["sizes"].combine_chunks().flatten().unique().to_pylist()),
    )


def _bit_indices(hashes: np.ndarray, size: int) -> np.ndarray:
    return hashes.view(np.int64) & (size - 1)


def _find_candidate_passages(
    texts: pa.Array, bloom_filter: _ShingleBloomFilter
) -> pa.Array:
    """Find the maximal passages in each text covered by shingles that pass the Bloom filter."""
    words = Words.find(texts)
    hashes = words.hashes()
    is_covered = np.zeros(len(hashes.values), bool)
    for size in bloom_filter.sizes:
        starts = np.flatnonzero(
            bloom_filter.passes(sliding_hashes(hashes.values, size))
        )
        is_covered[starts[:, None] + np.arange(size)] = True

    is_continuation = np.zeros(len(is_covered) + 1, bool)
    is_continuation[1:-1] = is_covered[:-1] & is_covered[1:]
    is_continuation[words.offsets] = False
    first_indices = np.flatnonzero(is_covered & ~is_continuation[:-1])
    last_indices = np.flatnonzero(is_covered & ~is_continuation[1:])
    passage_offsets = np.searchsorted(first_indices, words.offsets)
    starts = first_indices - np.repeat(words.offsets[:-1], np.diff(passage_offsets))
    passage_texts = gather(
        words.folded, words.starts[first_indices], words.ends[last_indices]
    ).to_arrow()
    passages = pa.StructArray.from_arrays(
        [starts, passage_texts.cast(pa.string())], ["start", "text"]
    )
    return pa.StructArray.from_arrays(
        [hashes.lengths, pa.ListArray.from_arrays(passage_offsets, passages)],
        ["n_words", "passages"],
    )
