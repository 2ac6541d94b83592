"""Quality rules on documents: repetition inside a text, and lines that many documents of one host share.

All of it is built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from flowlens.llm.tables import text_or_empty

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"


def _without(text: Column, characters: str) -> Column:
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def _words(text: Column) -> Column:
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def _covered_words(starts: Column, length: int) -> Column:
    """Words covered by windows of ``length`` words at the given starts, in order."""
    # Each window covers ``length`` words, less what the one before it has covered.
    return F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(-length).alias("last")), lambda done, start: F.struct(
        (done["n"] + F.least(F.lit(length), start - done["last"])).alias("n"), start.alias("last")))["n"]


def text_statistics(docs: DataFrame, window: int = 5) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (all long) to ``docs``.

    A null text counts as empty; an empty text has 0 in each column. Windows are
    compared by 64-bit hashes.
    """
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(WHITE_SPACE))) > 0)
    staged = docs.withColumns({
        "_h": F.transform(_words(text), lambda w: F.xxhash64(w)),
        "_lines": F.transform(lines, lambda line: F.xxhash64(line)),
        "word_chars": F.length(_without(text, WHITE_SPACE)).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long"),
    })
    runs = F.transform(F.slice("_h", 1, F.greatest(F.size("_h") - (window - 1), F.lit(0))), lambda h, i: F.xxhash64(
        h, *[F.get("_h", i + k) for k in range(1, window)]))
    staged = staged.withColumn("_runs", runs)
    # Sorted by hash, a window that occurs again has an equal neighbour. Only texts with such windows are sorted.
    placed = F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"),
                    F.sort_array(F.transform("_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    staged = staged.withColumn("_placed", placed)
    again = lambda p, k: (F.get("_placed", k - 1)["h"] == p["h"]) | (F.get("_placed", k + 1)["h"] == p["h"])
    staged = staged.withColumn("_starts", F.sort_array(F.filter(
        F.transform("_placed", lambda p, k: F.when(again(p, k), p["i"])), lambda i: i.isNotNull())))
    return staged.withColumns({
        "n_words": F.size("_h").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(_covered_words(F.col("_starts"), window), F.lit(0)).cast("long"),
    }).drop("_h", "_lines", "_runs", "_placed", "_starts")


def common_lines(docs: DataFrame, host: str, max_share: float, min_documents: int) -> DataFrame:
    """Places and lengths of the lines of each text that are common to its host: _text (a hash), _host, _common.

    Lines are compared in lower case, trimmed, with numbers as 0. A line is common
    when over ``max_share`` of the host's different texts hold it; ``min_documents``
    is a floor against chance matches on small hosts, and over so many texts have to
    hold it too. Copies of one text count once. Has no row for a text without common lines.
    """
    normal = F.regexp_replace(F.lower(text_or_empty()), "[0-9]+", "0")
    texts = docs.select(F.col(host).alias("_host"), F.xxhash64(text_or_empty()).alias("_text"), F.arrays_zip(
        F.split(normal, "\n").alias("line"), F.transform(F.split(text_or_empty(), "\n"), F.length).alias("chars")).alias("_lines"))
    lines = texts.select("_host", "_text", F.posexplode("_lines").alias("_at", "_line")).select(
        "_host", "_text", F.btrim("_line.line", F.lit(WHITE_SPACE)).alias("_line"), F.struct("_at", F.col("_line.chars").alias("_chars")).alias("_at")).where(
        "_line != ''").select("_host", "_text", F.xxhash64("_line").alias("_line"), "_at")
    # One row for each different line of a text: counts below are of different texts.
    lines = lines.groupBy("_host", "_text", "_line").agg(F.collect_set("_at").alias("_at"))
    per_host = docs.select(F.col(host).alias("_host"), F.xxhash64(text_or_empty()).alias("_text")).distinct().groupBy("_host").agg(
        F.count(F.lit(1)).alias("_texts"))
    counted = lines.groupBy("_host", "_line").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > min_documents)
    common = counted.join(per_host, counted["_host"].eqNullSafe(per_host["_host"])).where(
        F.col("_n") > max_share * F.col("_texts")).select(counted["_host"], "_line")
    hits = lines.join(common, lines["_host"].eqNullSafe(common["_host"]) & (lines["_line"] == common["_line"]), "left_semi")
    return hits.groupBy("_host", "_text").agg(F.flatten(F.collect_list("_at")).alias("_common"))


def without_lines(text: Column, places: Column) -> Column:
    """The text without the lines at the given places."""
    lines = F.split(text, "\n")
    rest = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), places)
    return F.array_join(F.transform(rest, lambda k: F.get(lines, k)), "\n")


def check_documents(docs: DataFrame, host: str = "source", max_share: float = 0.01, min_documents: int = 3,
                    min_left: float = 0.3, min_words: int = 10, max_repeat_percent: int = 20) -> DataFrame:
    """Remove the lines that each host repeats everywhere, and judge documents by their own repetition and by what is left.

    Adds the columns of :func:`text_statistics`, ``base_failed`` (too few words, or
    too many in repeated windows), ``text_left`` (the text without common lines),
    ``chars_left`` (its length) and ``kept``: not failed, and at least ``min_left`` of the text is left once the
    common lines are removed. Null and empty texts fail for want of words. Documents
    with a null host form one host. Equal rows get equal results; an empty table
    gives an empty one. Columns of ``docs`` with the names added are replaced.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "text_left", "chars_left", "kept"]
    docs = docs.select([F.col(f"`{c}`") for c in docs.columns if c not in added])
    judged = text_statistics(docs).withColumn("_text", F.xxhash64(text_or_empty())).withColumn("_chars", F.length(text_or_empty()))
    common = common_lines(docs, host, max_share, min_documents)
    joined = judged.join(common, judged[host].eqNullSafe(common["_host"]) & (judged["_text"] == common["_text"]), "left")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    text_left = F.when(F.col("_common").isNull(), text_or_empty()).otherwise(without_lines(text_or_empty(), F.col("_common._at")))
    # As long as text_left, but known without carrying texts through the join: each line goes with its line end.
    gone = F.aggregate(F.coalesce(F.col("_common._chars"), F.array().cast("array<int>")), F.lit(0), lambda total, n: total + n + 1)
    left = F.greatest(F.col("_chars") - gone, F.lit(0))
    return joined.select(
        *[judged[f"`{c}`"] for c in docs.columns], "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), text_left.alias("text_left"), left.alias("chars_left"), (~failed & (left >= min_left * F.col("_chars"))).alias("kept"))
