"""Detect benchmark text in training documents and remove the contaminated spans or documents.

The hashes of the benchmark's normalised n-grams are broadcast and used to filter each document's sliding
windows during the scan, so only candidate matches are shuffled. Candidates are then verified against the
n-gram text, which makes the result exact. Only built-in Spark functions are used.
"""

from __future__ import annotations

import string
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millgain.llm.support.frames import (
    ROW_KEY,
    join_by_row_key,
    row_key,
    unique_column_name,
    with_struct_fields,
)
from millgain.operators.joins import (
    FIELD_BYTES,
    MaterializedFrame,
    materialize_with_stats,
    salted_join,
)
from millgain.sources.workspace import materialize

WINDOW_WORDS = 10

# Every non-alphanumeric ASCII character is a word separator. They are listed individually because Java
# regex matches such a class with a table lookup, which is many times faster than testing each range.
SEPARATORS = "".join(f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum())

# Number of 64-bit cells in the Bloom filter used when there are too many hashes to broadcast.
BITMAP_CELLS = 2**20

WINDOW_EXPR = "slice(words, start + 1, width)"
NGRAM_EXPR = f"array_join({WINDOW_EXPR}, ' ') AS gram"
SPANS_TYPE = "array<struct<start: int, end: int>>"


def normalised_words(text: Column) -> Column:
    """Split text into words, lowercasing ASCII letters only. Null text gives an empty array."""
    is_ascii = F.octet_length(text) == F.length(text)
    ascii_lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return _words(F.when(is_ascii, F.lower(text)).otherwise(ascii_lowercased))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(f"[^{SEPARATORS}]+"), 0
    )


def _explode_windows(tokenized: DataFrame, widths: Column) -> DataFrame:
    """Explode ``words`` into sliding windows of the given widths, adding ``start``, ``width`` and ``hash``."""
    starts_expr = (
        "if(width BETWEEN 1 AND size(words), sequence(0, size(words) - width), NULL)"
    )
    with_width = tokenized.withColumn("width", F.explode(widths))
    return with_width.withColumn("start", F.expr(f"explode({starts_expr})")).withColumn(
        "hash", F.expr(f"xxhash64({WINDOW_EXPR})")
    )


def _build_benchmark_ngrams(
    benchmark: DataFrame, window_words: int
) -> MaterializedFrame:
    """Return each distinct n-gram once per item that contains it, plus once with a null ``item_id``."""
    items = benchmark.select(
        F.col("item_id").cast("string"), normalised_words(F.col("text")).alias("words")
    )
    windows = _explode_windows(
        items, F.array(F.least(F.size("words"), F.lit(window_words)))
    )
    ngrams = windows.selectExpr(
        "hash", NGRAM_EXPR, "width", "explode(array(item_id, NULL)) AS item_id"
    )
    return materialize_with_stats(ngrams.distinct(), widths="collect_set(width)")


def _find_candidate_hits(windows: DataFrame, ngrams: MaterializedFrame) -> DataFrame:
    """Keep the windows whose hash is in the benchmark. The Bloom filter fallback allows false positives."""
    hashes = materialize_with_stats(
        ngrams.frame.where("item_id IS NULL").select("hash")
    )
    if hashes.is_small:
        return windows.join(hashes.for_join, "hash", "left_semi")
    cell = F.pmod("hash", F.lit(BITMAP_CELLS)).alias("cell")
    bit_mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
            for shift in (40, 46, 52)
        )
    )
    bloom_filter = hashes.frame.groupBy(cell).agg(F.bit_or(bit_mask).alias("marked"))
    probed = windows.withColumn("cell", cell).join(F.broadcast(bloom_filter), "cell")
    return probed.where(F.col("marked").bitwiseAND(bit_mask) == bit_mask)


def _find_verified_hits(documents: DataFrame, ngrams: MaterializedFrame) -> DataFrame:
    """Return the rows of ``ngrams`` found in each document, with their word offsets in ``starts``."""
    tokenized = documents.select(
        *row_key(documents), normalised_words(F.col("text")).alias("words")
    )
    windows = _explode_windows(
        tokenized, F.lit(sorted(ngrams.figures["widths"])).cast("array<int>")
    )
    candidates = _find_candidate_hits(windows, ngrams).selectExpr(
        *ROW_KEY, "start", "hash", NGRAM_EXPR
    )
    hits = candidates.groupBy(*ROW_KEY, "hash", "gram").agg(
        F.collect_set("start").alias("starts")
    )
    if ngrams.is_small:
        return hits.join(ngrams.for_join, ["hash", "gram"])
    hits = materialize(hits)
    hash_counts = hits.groupBy("hash").agg(F.count("*").alias("n_rows"))
    benchmark_ngrams = ngrams.frame.withColumnRenamed("gram", "known")
    return salted_join(hits, benchmark_ngrams, ["hash"], hash_counts, by=ROW_KEY).where(
        "gram = known"
    )


def _summarize_contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Return ``ROW_KEY``, ``item_ids``, ``n_hit`` and ``spans`` for each contaminated document."""
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    hit_positions = (
        "flatten(transform(starts, start -> sequence(start, start + width - 1)))"
    )
    by_document = _find_verified_hits(
        documents, _build_benchmark_ngrams(benchmark, window_words)
    ).groupBy(*ROW_KEY)
    aggregated = by_document.agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.expr(
            f"sort_array(array_distinct(flatten(collect_list(if(item_id IS NULL, {hit_positions}, NULL))))) AS hit"
        ),
    )
    span_starts = "filter(hit, (word, place) -> NOT get(hit, place - 1) <=> word - 1)"
    span_ends = "filter(hit, (word, place) -> NOT get(hit, place + 1) <=> word + 1)"
    spans = f"CAST(zip_with({span_starts}, {span_ends}, (first, last) -> (first, last + 1)) AS {SPANS_TYPE}) AS spans"
    summary = materialize_with_stats(
        aggregated.selectExpr(
            *ROW_KEY, "item_ids", "bigint(size(hit)) AS n_hit", spans
        ),
        list_bytes=f"sum({4 * FIELD_BYTES} * (size(spans) + size(item_ids)) + octet_length(concat_ws('', item_ids)))",
    )
    return replace(
        summary, n_bytes=summary.n_bytes + (summary.figures["list_bytes"] or 0)
    ).for_join


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Annotate each document with the n-gram overlap of its full text and ``benchmark`` (``item_id, text``).

    An n-gram is ``window_words`` consecutive words of an item, or the whole item if it is shorter. A
    document word is a hit if any matching n-gram covers it. The added columns are ``n_words``, ``n_hit``,
    ``spans`` (maximal runs of hits as zero-based ``[start, end)`` ranges) and ``item_ids`` (the ids of
    items with a matching n-gram, as sorted strings).

    Null text has no words, in either input. Duplicate item ids are listed once, and an item with a null id
    matches but is not listed. Matching depends only on text, so documents may have null ids or duplicates.
    Other columns are preserved unless an output column has the same name. Empty ``documents`` gives no
    rows, and an empty benchmark gives no hits. Task memory grows with the longest text.
    """
    summary = _summarize_contamination(documents, benchmark, window_words)
    temp_col = unique_column_name(documents, "found")
    # Derive everything needed from the text before the join, so it is shuffled only if the caller selects it.
    n_words = F.size(_words(documents["text"])).cast("long").alias("n_words")
    with_counts = documents.withColumn(temp_col, F.struct(*row_key(documents), n_words))
    joined = with_counts.join(
        summary, [with_counts[temp_col][key] == summary[key] for key in ROW_KEY], "left"
    )
    result = F.struct(
        with_counts[temp_col]["n_words"].alias("n_words"),
        F.zeroifnull(summary["n_hit"]).alias("n_hit"),
        F.coalesce(summary["spans"], F.array()).alias("spans"),
        F.coalesce(summary["item_ids"], F.array()).alias("item_ids"),
    )
    return with_struct_fields(
        joined.select(documents["*"], result.alias(temp_col)), F.col(temp_col)
    ).drop(temp_col)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the documents for which ``find_contamination`` reports no hits, with their columns unchanged."""
    return join_by_row_key(
        documents,
        _summarize_contamination(documents, benchmark, window_words),
        "left_anti",
    )


def remove_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return all documents, with the words matched by ``find_contamination`` removed from ``text``.

    Each word is removed with its trailing separators, and the remaining text keeps its case and spacing.
    Null text stays null, and other columns are unchanged. New n-grams formed by a removal are not checked.
    """
    summary = _summarize_contamination(documents, benchmark, window_words)
    temp_col = unique_column_name(documents, "cut")
    tokens = F.regexp_extract_all(
        documents["text"], F.lit(f"[^{SEPARATORS}]+[{SEPARATORS}]*"), 0
    )
    spans_and_tokens = F.when(
        summary["spans"].isNotNull(), F.struct(summary["spans"], tokens.alias("tokens"))
    )
    joined = join_by_row_key(documents, summary, "left").select(
        documents["*"], spans_and_tokens.alias(temp_col)
    )
    spans, tokens = F.col(temp_col)["spans"], F.col(temp_col)["tokens"]
    clean_segments = F.zip_with(
        F.array_prepend(spans["end"], 0),
        F.array_append(spans["start"], F.size(tokens)),
        lambda start, end: F.array_join(F.slice(tokens, start + 1, end - start), ""),
    )
    leading_separators = F.regexp_extract("text", f"^[{SEPARATORS}]*", 0)
    return joined.withColumn(
        "text",
        F.coalesce(
            F.concat(leading_separators, F.array_join(clean_segments, "")), "text"
        ),
    ).drop(temp_col)
