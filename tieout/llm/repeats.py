"""Exact substring deduplication: find and remove passages repeated anywhere in a corpus.

A suffix array of the whole corpus would not fit on one machine. Instead, texts are split into
strips (see `tieout.llm.strips`) so that all occurrences of a sufficiently long substring fall into
one small bucket, and an enhanced suffix array is built per bucket. Only hashes are shuffled until a
bucket is known to contain more than one strip. The bytes of each distinct strip are then shuffled
once, regardless of how often it occurs.

A passage that appears in many different contexts skews its bucket with distinct strips. These are
processed recursively as a separate corpus and split into smaller strips, if necessary down to
single windows, where each bucket has one distinct strip. Strips with equal 128-bit hashes are
assumed to be equal.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    when,
)
from xxhash import xxh3_128_hexdigest

from tieout.llm.arrays import lengths_to_offsets, merge_spans, offsets_to_run_ids
from tieout.llm.batches import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    map_text_chunks,
    to_struct_array,
    make_text_udf,
    rebatch_by_group,
)
from tieout.llm.columns import document_hashes, deduplicate_by_keys, utf8_bytes
from tieout.llm.strips import (
    DIGEST_COLUMNS,
    OWNER_COLUMNS,
    STRIP_SCHEMA,
    extract_strips,
)
from tieout.llm.suffix_array import Strip, SuffixArray
from tieout.llm.word_windows import WINDOW_SCHEMA, extract_short_windows
from tieout.scale.lookups import LookupTable
from tieout.scratch import new_scratch_path, scratch_scope, stage, stage_in_folder

# Buckets whose approximate distinct strip count exceeds this threshold are split further.
STRIPS_PER_BUCKET = 512
# Fraction of a window's positions that are minimizer candidates, and the divisor per recursion.
_CHOICE_SHARE, _FINER = 0.64, 16

# (strip index within the bucket, start byte, end byte, optional repeat ID)
RepeatSpan = tuple[int, int, int, str | None]
SpanFinder = Callable[[list[Strip], int], Iterator[RepeatSpan]]

_REPEAT_SPAN_SCHEMA = (
    "digest_high bigint, digest_low bigint, start bigint, end bigint, repeat_id string"
)
_REMOVAL_RESULT_TYPE = "kept binary, removed array<struct<start bigint, end bigint>>"


def find_repeat_groups(
    docs: DataFrame, min_bytes: int = 400, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return all maximal repeat occurrences: `repeat_id`, the key, and byte `start` and `end`.

    Rows with the same `repeat_id` refer to identical bytes and cover every occurrence of them.
    A repeat that spans several strips is returned as one overlapping group per strip, which keeps
    the output size proportional to the input. Use `maximal_repeats` to merge these groups.

    Null text is treated as empty. The entire text of a duplicate row counts as repeated, but its
    occurrences are listed once.
    """
    return join_document_keys(
        occurrences(to_hashed_texts(docs, key, text), min_bytes), docs, key, text
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    key: str = "doc_id",
    text: str = "text",
    *,
    min_words: int | None = None,
    whole_characters: bool = False,
) -> DataFrame:
    """Remove repeats, returning each input as struct `row` with `kept` bytes and `removed` spans.

    A byte is removed if it is part of a `min_bytes`-byte substring that also occurs elsewhere, in
    the same document or another. All occurrences are removed, including the first. The
    `(start, end)` spans are sorted and maximal. With `whole_characters`, they are extended so that
    the remaining text is valid UTF-8. With `min_words`, repeated sequences of that many whole words
    are also removed, regardless of byte length.

    Null text is treated as empty. Each row is a separate document regardless of its key, so the
    text of a duplicate row counts as repeated.
    """
    spark = docs.sparkSession
    staging_path = new_scratch_path(spark, "repeats")
    with scratch_scope(spark):
        texts = to_hashed_texts(docs, key, text)
        repeats = _find_repeat_spans(texts, min_bytes, _find_covered_spans).drop(
            "repeat_id"
        )
        if min_words is not None:
            repeats = repeats.union(_find_short_repeats(texts, min_words, min_bytes))
        spans = collect_set(struct("start", "end")).alias("spans")
        spans_by_doc = stage_in_folder(
            spark, repeats.groupBy(*OWNER_COLUMNS).agg(spans), staging_path
        )

    hashed_docs = docs.select(*document_hashes(key, text), struct("*")).toDF(
        *OWNER_COLUMNS, "row"
    )
    content = utf8_bytes(col("row")[text])
    remove_udf = make_text_udf(
        partial(_remove_spans, whole_characters=whole_characters), _REMOVAL_RESULT_TYPE
    )
    # Only send texts that have spans to remove to the Python worker.
    cleaned = remove_udf(when(col("spans").isNotNull(), content), "spans")
    result = hashed_docs.join(
        spans_by_doc.hint("shuffle_hash"), OWNER_COLUMNS, "left"
    ).withColumn("cut", cleaned)
    return result.select(
        "row", coalesce("cut.kept", content).alias("kept"), "cut.removed"
    )


def to_hashed_texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Return each row's owner hash (of key and text), its `text` as bytes, and `copies` = 1."""
    texts = docs.select(
        *document_hashes(key, text), utf8_bytes(text), lit(1).cast("bigint")
    )
    return texts.toDF(*OWNER_COLUMNS, "text", "copies")


def occurrences(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return the `find_repeat_groups` rows for `to_hashed_texts` output, keyed by owner hash."""
    return _find_repeat_spans(texts, min_bytes, _find_occurrences)


def join_document_keys(
    spans: DataFrame, docs: DataFrame, key: str, text: str
) -> DataFrame:
    """Deduplicate the spans and replace their owner hashes with the keys from `docs`."""
    keys = (
        docs.select(*document_hashes(key, text), key)
        .toDF(*OWNER_COLUMNS, "key")
        .distinct()
    )
    distinct_spans = spans.select(
        *OWNER_COLUMNS, "repeat_id", "start", "end"
    ).distinct()
    return distinct_spans.join(keys, OWNER_COLUMNS).select(
        "repeat_id", col("key").alias(key), "start", "end"
    )


def _find_repeat_spans(
    texts: DataFrame, length: int, report: SpanFinder, choices: int = 0
) -> DataFrame:
    """Apply `report` to each bucket and return text-level spans: owner, start, end, repeat_id."""
    if length < 1:
        raise ValueError("a repeat has at least one byte")
    choices = choices or max(int(length * _CHOICE_SHARE), 1)
    extract = partial(extract_strips, length=length, choices=choices)
    strips = _filter_shared_buckets(map_text_chunks(texts, extract, STRIP_SCHEMA))
    distinct_strips = stage(_join_strip_text(strips, texts))

    needs_split = col("crowded") & lit(choices > 1)
    buckets = (
        distinct_strips.filter(~needs_split)
        .repartition("core")
        .sortWithinPartitions("core")
    )
    spans = buckets.mapInArrow(
        partial(_scan_buckets, length=length, report=report), _REPEAT_SPAN_SCHEMA
    )
    skewed = (
        distinct_strips.filter(needs_split)
        .select(*DIGEST_COLUMNS, "text", "copies")
        .toDF(*texts.columns)
    )
    if not skewed.isEmpty():
        spans = spans.union(
            _find_repeat_spans(skewed, length, report, max(choices // _FINER, 1))
        )

    joined = LookupTable(spans, *DIGEST_COLUMNS).attach(
        strips.select(*OWNER_COLUMNS, *DIGEST_COLUMNS, "starts")
    )
    text_offsets = [(col("at") + col(name)).alias(name) for name in ("start", "end")]
    return joined.withColumn("at", explode("starts")).select(
        *OWNER_COLUMNS, *text_offsets, "repeat_id"
    )


def _find_short_repeats(texts: DataFrame, words: int, length: int) -> DataFrame:
    """Find repeated n-grams of `words` words shorter than `length` bytes: owner, start, end."""
    if words < 1:
        raise ValueError("a repeat has at least one word")
    extract = partial(extract_short_windows, words=words, length=length)
    windows = stage(map_text_chunks(texts, extract, WINDOW_SCHEMA))
    counts = windows.groupBy(*DIGEST_COLUMNS).agg(
        count("*").alias("rows"), F.sum(F.size("starts")).alias("occurrences")
    )
    repeated = LookupTable(
        counts,
        *DIGEST_COLUMNS,
        values=[],
        where=col("occurrences") > 1,
        counted_by="rows",
    )
    matches = repeated.keep(windows).withColumn("start", explode("starts"))
    return matches.select(
        *OWNER_COLUMNS, "start", (col("start") + col("size")).alias("end")
    )


def _filter_shared_buckets(strips: DataFrame) -> DataFrame:
    """Keep strips whose minimizer occurs more than once, flagging skewed buckets as `crowded`."""
    spark = strips.sparkSession
    staging_path = new_scratch_path(spark, "strips")
    with scratch_scope(spark):
        strips = stage(strips)
        # An approximate count is safe: it only affects how buckets are split, not the results.
        distinct_count = approx_count_distinct(DIGEST_COLUMNS[0], rsd=0.25)
        buckets = strips.groupBy("core").agg(
            count("*").alias("rows"),
            F.sum("copies").alias("occurrences"),
            (distinct_count > STRIPS_PER_BUCKET).alias("crowded"),
        )
        shared_buckets = LookupTable(
            buckets,
            "core",
            values=["crowded"],
            where=col("occurrences") > 1,
            counted_by="rows",
        )
        return stage_in_folder(spark, shared_buckets.attach(strips), staging_path)


def _join_strip_text(strips: DataFrame, texts: DataFrame) -> DataFrame:
    """Deduplicate strips, summing `copies` and taking each `text` from one source document."""
    metadata_cols = ["core", "crowded", "lead", "size"]
    # Any source document works, but the choice must be deterministic across task retries.
    location = F.min(struct(*OWNER_COLUMNS, col("starts")[0].alias("start"))).alias(
        "place"
    )
    distinct_strips = strips.groupBy(*DIGEST_COLUMNS, *metadata_cols).agg(
        F.sum("copies").alias("copies"), location
    )
    slices = sort_array(
        collect_list(struct("start", *DIGEST_COLUMNS, *metadata_cols, "copies"))
    )
    slices_by_doc = (
        distinct_strips.select("*", "place.*")
        .groupBy(*OWNER_COLUMNS)
        .agg(slices.alias("wanted"))
    )
    sources = deduplicate_by_keys(
        texts.select(*OWNER_COLUMNS, "text"), *OWNER_COLUMNS
    ).join(slices_by_doc, OWNER_COLUMNS)
    # Slice before exploding to avoid copying a long text once per strip.
    strips_with_text = transform(
        "wanted",
        lambda strip: strip.withField(
            "text", substring("text", strip.start + 1, strip.size)
        ),
    )
    return sources.select(inline(strips_with_text)).drop("start", "size")


def _scan_buckets(
    batches: Iterator[pa.RecordBatch], length: int, report: SpanFinder
) -> Iterator[pa.RecordBatch]:
    for batch, offsets in rebatch_by_group(batches, ["core"]):
        strips = list(map(Strip, *(batch[name].to_pylist() for name in Strip._fields)))
        matches = [
            (start + strip_idx, *span)
            for start, end in pairwise(offsets.tolist())
            for strip_idx, *span in report(strips[start:end], length)
        ]
        if matches:
            indices, starts, ends, repeat_ids = zip(*matches, strict=True)
            spans = {
                "start": starts,
                "end": ends,
                "repeat_id": pa.array(repeat_ids, pa.string()),
            }
            yield pa.record_batch(
                {name: batch[name].take(list(indices)) for name in DIGEST_COLUMNS}
                | spans
            )


def _find_occurrences(strips: list[Strip], length: int) -> Iterator[RepeatSpan]:
    """Yield every occurrence of each maximal repeat, identified by its content hash."""
    suffix_array = SuffixArray(strips, length)
    for repeat in suffix_array.maximal_repeats():
        positions = suffix_array.places[repeat.ranks]
        strip_idx, start = positions[0]
        repeat_id = xxh3_128_hexdigest(
            strips[strip_idx].text[start : start + repeat.length]
        )
        yield from (
            (strip_idx, start, start + repeat.length, repeat_id)
            for strip_idx, start in set(positions)
        )


def _find_covered_spans(strips: list[Strip], length: int) -> Iterator[RepeatSpan]:
    """Return the union of `_find_occurrences` spans per strip, without enumerating nested ones."""
    suffix_array = SuffixArray(strips, length)
    max_lengths = [0] * len(suffix_array.places)
    for repeat in reversed(list(suffix_array.maximal_repeats())):
        max_lengths[repeat.ranks] = [repeat.length] * (
            repeat.ranks.stop - repeat.ranks.start
        )
    # All occurrences in a strip contain its minimizer, so their union is a single span.
    spans: dict[int, tuple[int, int]] = {}
    for (strip_idx, start), size in zip(suffix_array.places, max_lengths, strict=True):
        if size:
            span_start, span_end = spans.get(strip_idx, (start, start))
            spans[strip_idx] = min(span_start, start), max(span_end, start + size)
    return ((strip_idx, *span, None) for strip_idx, span in spans.items())


def _remove_spans(
    texts: pa.Array, spans: pa.ListArray, whole_characters: bool
) -> pa.StructArray:
    """Merge each text's spans and remove them from the text. Null texts remain null."""
    # A separator byte prevents spans of adjacent texts from merging.
    data, offsets = flatten_bytes(texts, b" ")
    text_starts = offsets[pc.list_parent_indices(spans).to_numpy()]
    starts, ends = (
        field.to_numpy() + text_starts for field in spans.flatten().flatten()
    )
    if whole_characters:
        for endpoints, step in ((starts, -1), (ends, 1)):
            while (
                is_continuation := (data[endpoints] >> 6 == 0b10)
                & (endpoints > text_starts)
            ).any():
                endpoints[is_continuation] += step
    starts, ends = merge_spans(starts, ends)

    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    keep_mask[offsets[1:] - 1] = False
    span_offsets = np.searchsorted(starts, offsets)
    kept_offsets = (
        offsets
        - np.arange(len(offsets))
        - lengths_to_offsets(ends - starts)[span_offsets]
    )
    text_starts = offsets[offsets_to_run_ids(span_offsets)]
    return to_struct_array(
        kept=pc.if_else(
            texts.is_valid(), to_binary_array(kept_offsets, data[keep_mask]), texts
        ),
        removed=to_list_array(
            span_offsets,
            to_struct_array(start=starts - text_starts, end=ends - text_starts),
        ),
    )
