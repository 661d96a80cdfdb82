"""Quality rules on documents, with boilerplate lines found across a whole host.

Text statistics of one document are array expressions on its words.  The
cross-document rule hashes normalised lines, counts the distinct documents of a
host that hold each, removes lines above the limits and rejects documents that
this leaves nearly empty.  All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.session import materialize

SPACE = r"[\x20\x09-\x0D]+"
LETTERS = "abcdefghijklmnopqrstuvwxyz"
REPEAT_WINDOW = 8
#: Fewest words by which two long lines are taken for copies of each other.
PIECE = 8


def words(text: Column) -> Column:
    """Runs of characters other than space and \\t to \\r."""
    return F.filter(F.split(text, SPACE), lambda w: w != "")


def repeated_words(word_list: Column, window: int = REPEAT_WINDOW) -> Column:
    """Words inside windows of ``window`` words that occur twice or more in the list.

    Equal windows become neighbours when (hash, position) pairs are sorted, so the
    cost stays near the length of the list.  Only lists with a repeated window sort.
    """
    starts = F.size(word_list) - window + 1

    def covered(pairs: Column) -> Column:
        count = F.size(pairs)
        twins = F.filter(
            F.transform(pairs, lambda p, i: F.when(
                ((i > 0) & (F.get(pairs, i - 1)["h"] == p["h"])) | ((i < count - 1) & (F.get(pairs, i + 1)["h"] == p["h"])), p["i"])),
            lambda i: i.isNotNull())
        spans = let(F.sort_array(twins), lambda at: F.transform(
            at, lambda p, i: F.least(F.lit(window), F.coalesce(F.get(at, i + 1) - p, F.lit(window)))))
        return F.aggregate(spans, F.lit(0), lambda a, b: a + b)

    def of(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), let(pairs, covered)).otherwise(0)

    each = F.transform(word_list, lambda w: F.xxhash64(w))
    hashed = let(each, lambda e: F.transform(F.sequence(F.lit(0), starts - 1), lambda i: F.xxhash64(*[F.get(e, i + k) for k in range(window)])))
    return F.when(starts > 1, let(hashed, of)).otherwise(0)


def let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once per row."""
    return F.get(F.transform(F.array(value), body), 0)


def text_statistics(text: Column) -> Column:
    """Struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    numbers = {
        "word_chars": F.char_length(F.regexp_replace(text, SPACE, "")),
        "n_symbols": F.char_length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
    }
    return let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        *[n.cast("long").alias(name) for name, n in numbers.items()],
        repeated_words(w).cast("long").alias("n_repeat_words"),
    ))


def line_pieces(word_list: Column) -> Column:
    """Hashes by which a line and its slightly edited copies meet: four stretches of words, or a short line as a whole."""
    n = F.size(word_list)
    width = F.greatest(F.lit(PIECE), F.pow(F.lit(2), F.floor(F.log2(n / 4)))).cast("int")
    starts = F.array(F.lit(1), width + 1, n - 2 * width + 1, n - width + 1)
    parts = F.transform(starts, lambda at: F.xxhash64(F.slice(word_list, at, width)))
    return F.when(n < 2 * PIECE, F.array(F.xxhash64(word_list))).otherwise(F.array_distinct(parts))


def frequent_lines(documents: DataFrame, *, min_documents: int, min_share: float) -> DataFrame:
    """Lines of each copy key that recur across a host: key, lines (struct of at and n_words).

    ``documents`` has key, host and text.  Versions of one text count once, so a
    much-copied article is not boilerplate.  A version is known by the longest line that
    is the text's own: neither it nor an edited copy is in ``min_documents`` texts.  Texts
    without such a line are known by the most frequent piece of their longest lines.
    """
    texts = documents.select("key", F.xxhash64("host").alias("host"), F.split(F.lower("text"), "\n").alias("all"))
    lines = texts.select("key", "host", F.posexplode("all").alias("at", "line")).where(F.trim("line") != "")
    lines = lines.select("key", "at", F.xxhash64("host", F.trim("line")).alias("line"), "host", words(F.col("line")).alias("words"))
    # A line has one to four pieces, so those of a whole line add up to 12 parts.
    parts = let(line_pieces(F.col("words")), lambda x: F.transform(x, lambda p: F.struct((12 / F.size(x)).cast("int").alias("parts"), p.alias("piece"))))
    pieces = lines.select("key", "host", "at", "line", F.size("words").alias("n_words"), F.inline(parts))
    pieces = pieces.withColumn("piece", F.xxhash64("host", "piece")).drop("host")
    # Written first, so that its size is known and the pieces need no shuffle to meet it while it is small.
    common = materialize(
        pieces.select("piece", F.xxhash64("key").alias("text")).distinct()
        .groupBy("piece").agg(F.count(F.lit(1)).alias("texts")).where(F.col("texts") >= min_documents), "common_pieces")
    size = F.floor(F.log2(F.greatest("n_words", F.lit(1))))
    shared = pieces.join(common, "piece").groupBy("key").agg(
        F.collect_set(F.struct("at", "n_words", "line")).alias("shared"),
        F.max(F.struct(size.alias("size"), "texts", "piece"))["piece"].alias("piece"),
        F.sum("parts").alias("parts"),
        F.bit_xor(F.xxhash64("at", "piece")).alias("together"),
    )
    shared = shared.withColumn("piece", F.when(F.col("parts") == 12 * F.size("shared"), F.col("together")).otherwise(F.col("piece")))
    measured = F.transform("all", lambda x: F.struct(F.length(F.trim(x)).alias("length"), F.xxhash64(F.trim(x)).alias("line")))
    known = texts.select("key", "host", measured.alias("all")).join(shared, "key", "left")
    others = F.array_except(F.sequence(F.lit(0), F.size("all") - 1), F.coalesce(F.transform("shared", lambda x: x["at"]), F.array().cast("array<int>")))
    own = F.array_max(let(F.col("all"), lambda x: F.transform(others, lambda i: F.get(x, i))))
    version = F.when(own["length"] > 0, own["line"]).otherwise(F.col("piece"))
    known = known.select("key", "host", "shared", version.alias("version"))
    sizes = known.groupBy("host").agg(F.count_distinct("version").alias("versions"))
    held = known.select("key", "host", "version", F.inline("shared"))
    frequent = (
        held.select("host", "line", "version").distinct().groupBy("host", "line").agg(F.count(F.lit(1)).alias("holders"))
        .where(F.col("holders") >= min_documents)
        .join(sizes, "host")
        .where(F.col("holders") >= min_share * F.col("versions"))
        .select("line")
    )
    return held.join(frequent, "line").groupBy("key").agg(F.collect_set(F.struct("at", "n_words")).alias("lines"))


def quality_rules(documents: DataFrame, *, host_col: str = "source", text_col: str = "text", result_col: str = "quality",
                  min_words: int = 20, max_repeat_percent: int = 30, min_documents: int = 10, min_share: float = 0.02,
                  max_removed_share: float = 0.8) -> DataFrame:
    """The documents with a struct column ``result_col`` of statistics, cleaned text and verdict.

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``: see ``text_statistics``.
    - ``base_failed``: under ``min_words`` words, or over ``max_repeat_percent`` of them in repeated windows.
    - ``n_removed``: words in lines that at least ``min_documents`` documents and ``min_share`` of
      the documents of the same host hold, whatever their case.  Copies and near copies of
      a document count as one.
    - ``clean_text``: the text without those lines.
    - ``kept``: false if ``base_failed``, if removal takes more than ``max_removed_share`` of the
      words, or if it takes more than half and leaves under ``min_words``.

    A null text counts as empty and fails; documents without host form one host; repeated
    rows get equal results; a column already named ``result_col`` is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    host = F.coalesce(F.col(host_col).cast("string"), F.lit(""))
    key = F.md5(F.concat(host, F.lit("\n"), text))
    lines = frequent_lines(documents.select(key.alias("key"), host.alias("host"), text.alias("text")),
                           min_documents=min_documents, min_share=min_share)
    removal = lines.select(F.col("key").alias("__key"), F.col("lines").alias("__lines"))
    measured = documents.withColumns({"__statistics": text_statistics(F.col(text_col)), "__key": key})
    joined = measured.join(removal, "__key", "left")
    taken = F.coalesce(F.aggregate("__lines", F.lit(0), lambda n, x: n + x["n_words"]), F.lit(0)).cast("long")
    n_words, n_repeat = F.col("__statistics.n_words"), F.col("__statistics.n_repeat_words")
    joined = joined.withColumns({
        "__taken": taken,
        "__failed": (n_words < min_words) | (100 * n_repeat > max_repeat_percent * n_words),
    })
    rest = n_words - F.col("__taken")
    depleted = (F.col("__taken") > max_removed_share * n_words) | ((F.col("__taken") > rest) & (rest < min_words))
    all_lines = F.split(text, "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.transform("__lines", lambda x: x["at"]))
    clean = let(all_lines, lambda x: F.array_join(F.transform(left, lambda i: F.get(x, i)), "\n"))
    result = F.struct(
        "__statistics.*",
        F.col("__failed").alias("base_failed"),
        F.col("__taken").alias("n_removed"),
        F.when(F.col("__taken") > 0, clean).otherwise(F.col(text_col)).alias("clean_text"),
        (~F.col("__failed") & ~depleted).alias("kept"),
    )
    return joined.withColumn(result_col, result).drop("__key", "__lines", "__statistics", "__taken", "__failed")
