"""Secrets in texts, found by patterns and by entropy.

Three patterns find assigned passwords and tokens, cloud access keys and long
hexadecimal strings.  Beyond them, every long unbroken string is read with a
sliding window: character counts are updated as the window moves, and its
Shannon entropy is compared with a limit for the string's character class.
Well-known harmless shapes are never reported.  All of it runs as DataFrame
expressions on one row at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from macroseries.llm.arrays import let
from macroseries.sources.tables import read_table

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED = 6
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"

WINDOW = 20
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
#: Lowest entropy in bits of a window that counts as random, by the characters of
#: the string: about one random window in a hundred lies below it.  Letters and
#: digits of one case may follow a prefix of words; where the letters stand in
#: longer runs only, as in words with numbers, the limit for mixed strings holds.
HEX_ENTROPY = 2.9
MIXED_ENTROPY = 3.7
PREFIX = "^(?!(?:[A-Za-z]{3,}+|[0-9_=-]++)+$)(?:[A-Za-z]++[_-])*"
CLASS_ENTROPY = [
    (r"^[0-9a-fA-F]+$", HEX_ENTROPY),
    (r"^(?:[a-z+/_=-]+|[A-Z+/_=-]+)$", 3.2),
    (r"^[A-Za-z+/_=-]+$", 3.55),
    (PREFIX + r"(?:[a-z2-7]{20,}|[A-Z2-7]{20,})=*$", 3.3),
    (PREFIX + r"(?:[a-z0-9]{20,}|[A-Z0-9]{20,})=*$", 3.4),
]
#: Repeated characters, numbers, UUIDs, placeholders and the alphabet.
ALLOWED = r"(?i)^(?:[0-9+/_=-]+|(.)\1+|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})$|example|placeholder|xxxxxx|abcdefghijklm"
#: Words and numbers, in paths and names too; they are allowed if the words can be read.
WORDS = r"(?i)^(?:(?:[a-z]+|[0-9]+)(?:[+/_=-]+(?:[a-z]+|[0-9]+))*[+/_=-]*|[a-z+/_=-]+)$"
#: Pairs of letters that are rare within words: about a third of all pairs.
RARE_PAIR = (
    "(?i)(?=aq|b[fghkmnqvwxz]|c[bgjqvwxz]|d[jkqxz]|f[bhjkmnpqvwxz]|g[bcdfjkqvwxyz]|h[bcdfghjkpqvxyz]|i[iwy]|j[b-df-np-tv-z]|k[bdfghjkmpqvxyz]"
    "|l[hjqwxz]|m[cfghjkqrvwxz]|n[jqwx]|oq|p[bgjkmqvwxz]|q[a-tv-z]|r[jqx]|s[jqxz]|t[gjkqx]|u[quwy]|v[b-df-hj-npqs-z]|w[bfgjkmpqtuvwxyz]"
    "|x[bdghjklnoqruvwz]|y[bdghjkquvwxyz]|z[cdfghjkmnpqrsvxy])"
)
#: A part of a string is no word if it has one such pair for so many characters.
RARE_EVERY = 7
FIRST_CODE, CODES = 43, 80
MASK = "[secret]"


def _span(start: Column, end: Column, rank: int) -> Column:
    return F.struct(start.cast("int").alias("start"), F.lit(rank).alias("rank"), end.cast("int").alias("end"))


def no_spans() -> Column:
    return F.array().cast("array<struct<start:int,rank:int,end:int>>")


def matches(text: Column, pattern: str, rank: int) -> Column:
    """The spans of a pattern's matches from left to right."""

    def place(found: Column, between: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), no_spans().alias("spans"))

        def step(done: Column, i: Column) -> Column:
            begin = done["at"] + F.length(between[i])
            end = begin + F.length(found[i])
            return F.struct(end.alias("at"), F.concat(done["spans"], F.array(_span(begin, end, rank))).alias("spans"))

        return F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), start, step, lambda done: done["spans"])

    every = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return let(every, lambda found: F.when(F.size(found) > 0, let(F.split(text, pattern, -1), lambda between: place(found, between))).otherwise(no_spans()))


def assigned(text: Column) -> Column:
    """The spans of assignments whose value is long enough."""
    values = F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2))
    kept = lambda spans: let(values, lambda value: F.filter(spans, lambda span, i: F.length(value[i]) >= MIN_ASSIGNED))
    return let(matches(text, ASSIGN, 0), lambda spans: F.when(F.size(spans) > 0, kept(spans)).otherwise(spans))


def random_part(string: Column) -> Column:
    """Where the random windows of a string begin and end, or null.

    The entropy of a window of n characters is log2(n) less the mean of
    c * log2(c) over its character counts c; one character enters and one
    leaves at each step, so only two counts change."""
    weight = lambda count: F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(F.lit(0.0))
    code = lambda characters, i: F.ascii(characters[i]) - FIRST_CODE
    limit = F.coalesce(*[F.when(string.rlike(shape), F.lit(least)) for shape, least in CLASS_ENTROPY], F.lit(MIXED_ENTROPY))

    def scan(characters: Column, limit: Column) -> Column:
        def step(done: Column, i: Column) -> Column:
            enters, leaves = code(characters, i), F.when(i >= WINDOW, code(characters, i - WINDOW)).otherwise(F.lit(-1))
            without = F.transform(done["counts"], lambda count, k: count - F.when(k == leaves, 1).otherwise(0))
            changed = let(F.struct(enters.alias("enters"), leaves.alias("leaves"), without.alias("counts")), lambda now: F.struct(
                F.transform(now["counts"], lambda count, k: count + F.when(k == now["enters"], 1).otherwise(0)).alias("counts"),
                (
                    done["sum"]
                    - F.when(now["leaves"] >= 0, weight(F.get(done["counts"], now["leaves"])) - weight(F.get(now["counts"], now["leaves"]))).otherwise(F.lit(0.0))
                    + weight(F.get(now["counts"], now["enters"]) + 1) - weight(F.get(now["counts"], now["enters"]))
                ).alias("sum"),
            ))

            def mark(now: Column) -> Column:
                random = (i >= WINDOW - 1) & (F.log2(F.lit(float(WINDOW))) - now["sum"] / WINDOW >= limit)
                return F.struct(
                    now["counts"].alias("counts"), now["sum"].alias("sum"),
                    F.when(random & done["first"].isNull(), i - WINDOW + 1).otherwise(done["first"]).alias("first"),
                    F.when(random, i + 1).otherwise(done["last"]).alias("last"),
                )

            return let(changed, mark)

        start = F.struct(
            F.array_repeat(F.lit(0), CODES).alias("counts"), F.lit(0.0).alias("sum"),
            F.lit(None).cast("int").alias("first"), F.lit(None).cast("int").alias("last"),
        )
        ends = lambda done: F.when(done["first"].isNotNull(), F.struct(done["first"].alias("first"), done["last"].alias("last")))
        return F.aggregate(F.sequence(F.lit(0), F.size(characters) - 1), start, step, ends)

    return let(F.struct(F.split(string, "").alias("characters"), limit.alias("limit")), lambda given: scan(given["characters"], given["limit"]))


def readable(string: Column) -> Column:
    """Whether the string and each of its parts have few rare pairs of letters."""
    parts = F.concat(F.array(string), F.split(string, "[0-9+/_=-]+"))
    return ~F.exists(parts, lambda part: F.regexp_count(part, F.lit(RARE_PAIR)) * RARE_EVERY >= F.greatest(F.length(part), F.lit(WINDOW)))


def harmless(string: Column) -> Column:
    """Whether a string has a shape that is never reported."""
    return string.rlike(ALLOWED) | (string.rlike(WORDS) & readable(string))


def random_strings(text: Column) -> Column:
    """The spans of strings that look random and have no allowed shape."""

    def shrink(span: Column) -> Column:
        string = F.substring(text, span["start"] + 1, span["end"] - span["start"])
        part = let(string, lambda value: F.when(~harmless(value), random_part(value)))
        return let(part, lambda found: F.when(found.isNotNull(), _span(span["start"] + found["first"], span["start"] + found["last"], 3)))

    return F.filter(F.transform(matches(text, CANDIDATE, 3), shrink), lambda span: span.isNotNull())


def secret_spans(text: Column) -> Column:
    """All spans of a text in order: ``start``, ``rank`` in ``KINDS``, ``end``."""
    find = lambda value: F.concat(assigned(value), matches(value, ACCESS, 1), matches(value, HEX, 2), random_strings(value))
    return let(F.coalesce(text, F.lit("")), lambda value: F.array_sort(find(value)))


def describe(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.concat_ws(",", F.transform(spans, lambda span: F.concat_ws(":", kinds[span["rank"]], span["start"].cast("string"), span["end"].cast("string"))))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The secrets of every document, counted by pattern, with all spans.

    Positions count code points; ends are exclusive.  Null and empty texts have
    no secrets; repeated rows give repeated rows.
    """
    docs = read_table(spark, root, "documents").select("doc_id", F.explode(F.array(secret_spans(F.col("text")))).alias("found"))
    count = lambda rank: F.size(F.filter("found", lambda span: span["rank"] == rank)).cast("long")
    return docs.select(
        "doc_id",
        *[count(rank).alias(f"n_{kind}") for rank, kind in enumerate(KINDS)],
        F.sha2(describe(F.filter("found", lambda span: span["rank"] < 3)), 256).alias("base_sha256"),
        describe(F.col("found")).alias("spans"),
    )


def masked(text: Column) -> Column:
    """A text with every secret replaced by ``MASK``; overlapping ones by one."""

    def cut(value: Column, spans: Column) -> Column:
        def step(done: Column, span: Column) -> Column:
            new = F.when(span["start"] >= done["at"], F.concat(done["text"], F.substring(value, done["at"] + 1, span["start"] - done["at"]), F.lit(MASK)))
            return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.coalesce(new, done["text"]).alias("text"))

        start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
        return F.aggregate(spans, start, step, lambda done: F.concat(done["text"], F.substr(value, done["at"] + 1)))

    return let(text, lambda value: let(secret_spans(value), lambda spans: F.when(F.size(spans) > 0, cut(value, spans)).otherwise(value)))
