"""Merge the fragments of long repeats from `find_repeat_groups` into full maximal repeats."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    lit,
    nullif,
    sha2,
    struct,
    substring,
    transform,
    when,
)

from tieout.llm.repeats import occurrences, to_hashed_texts, join_document_keys
from tieout.llm.strips import OWNER_COLUMNS
from tieout.scale.lookups import LookupTable
from tieout.scratch import stage


def maximal_repeats(
    docs: DataFrame, min_bytes: int = 400, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return all occurrences of repeats that cannot be extended without losing an occurrence.

    The schema and edge-case handling match `find_repeat_groups`, but each repeat forms one group
    regardless of length. A string repeated n times in a row yields n maximal repeats with n * n / 2
    occurrences, so prefer `find_repeat_groups` if the corpus may contain long periodic texts.
    """
    texts = to_hashed_texts(docs, key, text)
    start, end = col("start"), col("end")

    # A chain is a run of fragments in one text with no uncovered `min_bytes` window between them.
    by_text = Window.partitionBy(*OWNER_COLUMNS).orderBy("start")
    prev_max_end = F.max(end).over(by_text.rangeBetween(Window.unboundedPreceding, -1))
    fragments = occurrences(texts, min_bytes).withColumn(
        "breaks", start > prev_max_end - min_bytes + 1
    )
    chained = fragments.withColumn("chain", count_if("breaks").over(by_text))

    # A maximal repeat's first window is left-maximal and its last window is right-maximal.
    boundary_starts = chained.withColumn(
        "start", explode(array(start, end - min_bytes))
    )
    windows = _find_repeated_spans(
        boundary_starts.withColumn("end", start + min_bytes), texts
    )
    chains = windows.groupBy(*OWNER_COLUMNS, "chain").agg(
        collect_set(when(col("left_diverse"), start)).alias("start"),
        collect_set(when(col("right_diverse"), end)).alias("end"),
    )
    spans = chains.withColumn("start", explode(start)).withColumn("end", explode(end))
    repeats = _find_repeated_spans(spans.filter(end - start >= min_bytes), texts)
    return join_document_keys(
        repeats.filter("left_diverse AND right_diverse"), docs, key, text
    )


def _find_repeated_spans(spans: DataFrame, texts: DataFrame) -> DataFrame:
    """Return spans with duplicate content, flagging whether the adjacent byte on each side varies."""

    def describe_span(span: Column) -> Column:
        content = substring("text", span.start + 1, span.end - span.start)
        return struct(
            span.alias("span"),
            sha2(content, 224).alias("repeat_id"),
            when(span.start > 0, F.hex(substring("text", span.start, 1))).alias("left"),
            nullif(F.hex(substring("text", span.end + 1, 1)), lit("")).alias("right"),
        )

    def is_diverse(side: str) -> Column:
        at_text_boundary = count(side) < count("*")
        return (at_text_boundary | (F.min(side) != F.max(side))).alias(
            f"{side}_diverse"
        )

    span_set = collect_set(struct("chain", "start", "end")).alias("spans")
    sources = LookupTable(
        spans.groupBy(*OWNER_COLUMNS).agg(span_set), *OWNER_COLUMNS
    ).attach(texts)
    hashed_spans = stage(
        sources.select(*OWNER_COLUMNS, inline(transform("spans", describe_span)))
    )
    repeat_stats = hashed_spans.groupBy("repeat_id").agg(
        count("*").alias("copies"), is_diverse("left"), is_diverse("right")
    )
    duplicates = LookupTable(
        repeat_stats, "repeat_id", where=col("copies") > 1, counted_by="copies"
    )
    return duplicates.attach(hashed_spans.select(*OWNER_COLUMNS, "span.*", "repeat_id"))
