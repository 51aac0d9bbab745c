"""Quality rules on single texts, and lines that many documents of a host share.

Lines are normalised and hashed; a line found in more than a set share of a
host's documents is boilerplate and is removed. A document that has too few
words left is rejected. Built-in column functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.common import WORD, let, stored, without

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
# A line is boilerplate when more documents of the host than this have it.
MAX_LINE_SHARE = 0.05
MAX_LINE_DOCS = 10

ADDED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
         "words_left", "kept")


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def _lines(text: Column) -> Column:
    """The lines that hold a word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of ``WINDOW`` words that occurs again.

    Windows are compared by hash. Only texts with a repeated window pay for
    the second part: sorting the windows, and adding up the ground that the
    repeated ones cover.
    """
    def covered(windows: Column) -> Column:
        marked = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        places = let(marked, lambda m: F.array_sort(F.transform(F.filter(
            F.transform(m, lambda x, k: F.when(
                F.coalesce(x["h"] == F.when(k > 0, F.get(m, k - 1))["h"], F.lit(False))
                | F.coalesce(x["h"] == F.get(m, k + 1)["h"], F.lit(False)), x["i"])),
            lambda i: i.isNotNull()), lambda i: i)))
        return let(places, lambda p: F.aggregate(
            F.transform(p, lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - at, F.lit(WINDOW)))),
            F.lit(0), lambda a, b: a + b))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = let(hashes, lambda h: F.transform(
        F.sequence(F.lit(0), F.size(h) - WINDOW),
        lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)])))
    return F.when(F.size(words) > WINDOW, let(windows, lambda w: F.when(
        F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))).otherwise(0)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that need one text only, and ``base_failed``."""
    t = F.coalesce(F.col(text), F.lit(""))
    counts = let(_words(t), lambda w: F.struct(F.size(w).alias("n"), repeated_words(w).alias("again")))
    dup_lines = let(_lines(t), lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))
    length = lambda drop: F.length(F.regexp_replace(t, drop, ""))
    return (without(docs, *ADDED, "_counts")
            .withColumn("_counts", counts)
            .select("*", F.col("_counts.n").cast("long").alias("n_words"),
                    length(r"[\x20\x09-\x0D]+").cast("long").alias("word_chars"),
                    length(r"[^#*$%&|<>]+").cast("long").alias("n_symbols"),
                    dup_lines.cast("long").alias("n_dup_lines"),
                    F.col("_counts.again").cast("long").alias("n_repeat_words"))
            .drop("_counts")
            .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))))


def _line_hash(line: Column) -> Column:
    """Hash of a line without regard to case, digits and spacing."""
    plain = F.regexp_replace(F.lower(F.trim(line)), r"[0-9]+", "0")
    return F.xxhash64(F.regexp_replace(plain, r"\s+", " "))


def boilerplate(docs: DataFrame, id_col: str = "doc_id", text: str = "text", host: str = "source",
                max_share: float = MAX_LINE_SHARE, max_docs: int = MAX_LINE_DOCS) -> DataFrame:
    """Per document with boilerplate, the hashes of its lines that are too
    frequent on its host (``lines``).

    Exact copies of a text count once, so that copying a page doesn't turn
    its lines into boilerplate. Hosts that are null count as one host.
    """
    lines = stored(docs.select(
        F.col(id_col).alias("doc"), F.xxhash64(F.coalesce(F.col(host), F.lit("")), F.col(host).isNull()).alias("host"),
        F.xxhash64(text).alias("copy"),
        F.array_distinct(F.transform(_lines(F.col(text)), _line_hash)).alias("lines")), "lines")
    # Hot lines and hosts shrink before they meet: distinct texts first, then counts.
    hosts = lines.select("host", "copy").distinct().groupBy("host").agg(F.count("*").alias("texts"))
    each = lines.select("doc", "host", "copy", F.explode("lines").alias("line"))
    counts = (each.select("host", "line", "copy").distinct()
              .groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") > max_docs))
    frequent = counts.join(hosts, "host").where(F.col("n") > max_share * F.col("texts")).select("host", "line")
    return (each.join(frequent, ["host", "line"], "left_semi")
            .groupBy("doc").agg(F.collect_set("line").alias("lines")))


def apply_rules(docs: DataFrame, id_col: str = "doc_id", text: str = "text", host: str = "source",
                **limits) -> DataFrame:
    """Measure every document, remove boilerplate lines from its text and decide.

    Added columns, which replace input columns of these names: the counts of
    ``measure`` over the whole original text, ``words_left`` after removal,
    and ``kept``: false if ``base_failed``, or if fewer than ``MIN_WORDS`` words
    and less than half of the text are left. Null texts count as empty and stay null; rows that share an id
    are judged each by its own text.
    """
    found = boilerplate(docs, id_col, text, host, **limits)
    word_lines = F.transform(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), lambda line: F.struct(
        F.when(line.rlike(WORD), _line_hash(line)).alias("hash"),
        F.regexp_count(line, F.lit(WORD)).alias("n")))
    measured = (measure(docs, text).withColumn("_lines", word_lines)
                .join(found.select(F.col("doc").alias("_doc"), F.col("lines").alias("_gone")),
                      F.col(id_col) == F.col("_doc"), "left"))
    stays = lambda line: ~F.coalesce(F.array_contains(F.col("_gone"), line), F.lit(False))
    left = F.aggregate(F.filter("_lines", lambda x: stays(x["hash"])), F.lit(0), lambda a, x: a + x["n"])
    cleaned = F.array_join(F.filter(F.split(F.col(text), "\n"),
                                    lambda line: ~line.rlike(WORD) | stays(_line_hash(line))), "\n")
    names = [F.when(F.col("_gone").isNull(), F.col(text)).otherwise(cleaned).alias(text) if c == text
             else F.col(f"`{c}`") for c in without(docs, *ADDED).columns]
    return (measured.withColumn("words_left", F.when(F.col("_gone").isNull(), F.col("n_words"))
                                .otherwise(left).cast("long"))
            .withColumn("kept", ~F.col("base_failed") & (
                (F.col("words_left") >= MIN_WORDS) | (2 * F.col("words_left") >= F.col("n_words"))))
            .select(*names, *ADDED))
