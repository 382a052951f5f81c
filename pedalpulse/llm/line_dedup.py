"""Corpus-wide deduplication of repeated line sequences. Runs no Python on the executors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalpulse.llm.rows import join_results, row_key
from pedalpulse.llm.text import WORD_PATTERN
from pedalpulse.operators.lookup import broadcast_if_small, salted_join
from pedalpulse.storage import materialize, create_scratch_folder


def remove_repeated_lines(
    docs: DataFrame, *, window: int = 3, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove duplicate line windows from each text, keeping the first occurrence in the corpus.

    A window is ``window`` consecutive lines, compared exactly. Blank lines are skipped when
    building windows, and are removed only if they fall inside a removed window. The first
    occurrence is the one with the smallest id (nulls first) and then the smallest line number, so
    duplicates within a single text are also removed.

    Every row is returned, with the deduplicated text and ``removed_spans``: the merged, zero-based
    ``(first, last)`` ranges of removed lines. Texts that are null or shorter than a window are
    unchanged, and a text with all lines removed becomes empty. Rows with the same id and text are
    treated as one document and get the same result; different texts with the same id are ordered
    by hash. Other columns are preserved, but an existing ``removed_spans`` is overwritten. An
    empty input gives an empty result.
    """
    if window < 1:
        raise ValueError("a window needs at least one line")
    key = row_key(doc_id, text)
    with create_scratch_folder(docs.sparkSession, "line-windows") as scratch:
        windows = scratch.store(
            _hash_line_windows(docs.select(key, text).toDF("key", "text"), window)
        )
        duplicates = _find_later_occurrences(
            windows, scratch.store(_find_first_occurrences(windows))
        )
        spans = materialize(_merge_spans(duplicates), "line-spans")
    removed_spans = F.col("removed_spans")
    docs_with_spans = join_results(
        docs, key, broadcast_if_small(spans, F.size(removed_spans))
    )
    deduplicated_text = F.when(removed_spans.isNull(), F.col(text)).otherwise(
        _remove_spans(F.col(text), removed_spans)
    )
    return docs_with_spans.withColumns(
        {text: deduplicated_text, "removed_spans": F.coalesce(removed_spans, F.array())}
    )


def _hash_line_windows(docs: DataFrame, window_size: int) -> DataFrame:
    """Return each window's 128-bit ``digest``, ``place`` (key and first line) and ``last`` line."""

    def index_non_blank_line(line: Column, line_number: Column) -> Column:
        return F.when(
            line.rlike(WORD_PATTERN),
            F.struct(line_number.alias("number"), line.alias("line")),
        )

    non_blank_lines = F.array_compact(
        F.transform(F.split("text", "\n"), index_non_blank_line)
    )
    window_count = F.greatest(F.size("lines") - window_size + 1, F.lit(0))
    line_columns = [f"line_{offset}" for offset in range(window_size)]
    shifted = [
        F.slice("lines", start, window_count).alias(name)
        for start, name in enumerate(line_columns, 1)
    ]
    windows = docs.select("key", non_blank_lines.alias("lines")).select(
        "key", F.inline(F.arrays_zip(*shifted))
    )
    return windows.select(
        F.unhex(
            F.md5(F.concat_ws("\n", *(f"{name}.line" for name in line_columns)))
        ).alias("digest"),
        F.struct("key", F.col(f"{line_columns[0]}.number").alias("first")).alias(
            "place"
        ),
        F.col(f"{line_columns[-1]}.number").alias("last"),
    )


def _find_first_occurrences(windows: DataFrame) -> DataFrame:
    digest_stats = windows.groupBy("digest").agg(
        F.min("place").alias("origin"), F.count("*").alias("n")
    )
    return digest_stats.where(F.col("n") > 1).drop("n")


def _find_later_occurrences(
    windows: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    duplicates = salted_join(windows, first_occurrences, "digest").where(
        F.col("place") != F.col("origin")
    )
    return duplicates.select(
        "place.key", F.struct("place.first", "last").alias("window")
    )


def _merge_spans(duplicates: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent windows into spans.

    The size of the collected array is bounded by the document's line count.
    """
    doc_windows = duplicates.groupBy("key").agg(
        F.sort_array(F.collect_set("window")).alias("windows")
    )

    def has_gap(left: Column, right: Column) -> Column:
        return F.coalesce(right["first"] > left["last"] + 1, F.lit(True))

    def build_span(start_window: Column, end_window: Column) -> Column:
        return F.struct(
            start_window["first"].alias("first"), end_window["last"].alias("last")
        )

    start_windows = F.filter(
        "windows", lambda current, index: has_gap(F.get("windows", index - 1), current)
    )
    end_windows = F.filter(
        "windows", lambda current, index: has_gap(current, F.get("windows", index + 1))
    )
    return doc_windows.select(
        "key", F.zip_with(start_windows, end_windows, build_span).alias("removed_spans")
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Return ``text`` without the lines covered by ``spans``."""

    def join_remaining_lines(lines: Column) -> Column:
        starts = F.array_prepend(F.transform(spans, lambda span: span["last"] + 1), 0)
        ends = F.array_append(spans["first"], F.size(lines))
        segments = F.zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )
        return F.array_join(F.flatten(segments), "\n")

    # Wrap the lines in a one-element array so the text is split once, not once per segment.
    return F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]
