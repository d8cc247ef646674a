"""Secret scanning with fixed patterns and character Markov models, in DataFrame functions alone.

Three patterns find assigned credentials, access keys and long hexadecimal
strings.  Beyond them, every other long string of key characters is judged by
two character Markov models, one of random strings and one of ordinary words,
numbers, dates, rulers and identifiers: where the log-likelihood ratio per
character exceeds a limit, the string is a secret too.  The random model is
trained on the values that the patterns find, the ordinary one on the strings
beside them, both from a bounded sample of the texts.  Each is mixed with a fixed
model, so characters that the sample lacks are no sign of a secret by themselves.

Positions count code points; the end is exclusive.  Null and empty texts have no
spans.  Repeated ids are scanned row by row.  Without any samples the fixed
models decide alone.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage

#: Kind, pattern, group whose length counts, and the least length.
PATTERNS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"(AKIA)([A-Z0-9]+)", 0, 20),
    ("hex", r"()([0-9a-f]{24,})", 0, 24),
]
#: Strings that the models judge, and the shortest ones.
CANDIDATE, CANDIDATE_LENGTH = r"[A-Za-z0-9+/_=-]", 20
#: Log-likelihood ratio per character above which a string counts as random.
LIMIT = 0.5
#: Texts that the models are trained on, about; the hashed id decides, in so many steps.
SAMPLE, STEPS = 4_000, 1_000_000
#: How many characters seen anywhere weigh as much as those seen after one character.
BACKOFF = 5.0
#: The same for the fixed model of ordinary strings, and the least share that it always has.
USUAL_BACKOFF, USUAL_SHARE = 50.0, 0.15
#: Share of evenly drawn characters in the model of random strings.
EVEN_SHARE = 0.5
#: Characters told apart by the models; all others are one class.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
#: Kinds of characters; the fixed model of ordinary strings knows only how kinds follow each other.
KINDS = [ALPHABET[:26], ALPHABET[26:52], ALPHABET[52:62], *ALPHABET[62:], " "]
#: Ordinary strings that hold more than letters.
USUAL = [
    *["=" * 60, "-" * 60, "_" * 60, "+" * 40, "/" * 40, "+----------+------+", "-=-=-=-=-", "0123456789" * 12],
    *["2024-01-02", "2024-01-02-2024-02-03", "2024/01/02", "01/02/2024", "20240102-101500", "20240102_101500"],
    *["555-0100-2000", "+1-555-0100", "section-3-2", "chapter_12", "image-0042", "IMG_20240102_101500", "ISO-8859-1"],
    *["utf8_to_utf16_converter", "int64_to_float32", "x86_64", "sha256", "h264", "mp3", "3d", "10km", "200px", "4th", "1st"],
    *["v1/users/42/orders/1001", "/var/log/app/2024/01/02", "src/main/java/org/example", "and/or", "key=value", "page=2", "a=1"],
    *["b+c", "C++", "GetHTTPResponseCode", "readFileSync", "parseJSONObject", "MAX_RETRY_COUNT", "README"],
]
#: What it costs to pass from ordinary text to a secret, or back, within a string.
PASSAGE = 3.0
MASKED = "[SECRET]"


def _found(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Spans (kind, start, end, value) of a pattern's matches, leftmost first, without those that are too short.

    Each match is taken with the text since the one before (``\\G``), so the running length gives its place.
    """
    next_match = F.lit(rf"\G(?s)(.*?)(?:{pattern})")
    lead, head, value = (F.regexp_extract_all(text, next_match, F.lit(k)) for k in (1, 2, 3))
    parts = F.arrays_zip(lead.alias("lead"), head.alias("head"), value.alias("value"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["lead"])
        end = start + F.length(part["head"]) + F.length(part["value"])
        counted = F.length(part["value"]) if group else end - start
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), part["value"].alias("value"))
        return F.struct(
            end.alias("at"), F.when(counted >= least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans")
        )

    empty = F.expr("CAST(array() AS array<struct<start:int,kind:string,end:int,value:string>>)")
    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step, lambda state: state["spans"])


def pattern_spans(text: Column) -> Column:
    """All spans of the fixed patterns; texts that match none are not taken apart."""
    empty = F.expr("CAST(array() AS array<struct<start:int,kind:string,end:int,value:string>>)")
    return F.concat(
        *[F.when(text.rlike(pattern), _found(text, kind, pattern, group, least)).otherwise(empty) for kind, pattern, group, least in PATTERNS]
    )


def _pairs(value: Column) -> Column:
    """The pairs of neighbouring characters of a string, with characters outside the alphabet as a space."""
    letters = F.split(F.regexp_replace(value, f"[^{ALPHABET}]", " "), "")
    rest = F.length(value) - 1
    return F.zip_with(F.slice(letters, 1, rest), F.slice(letters, F.lit(2), rest), lambda a, b: F.concat(a, b))


def _place(pair: Column) -> Column:
    """A number below 2 ** 14 for a pair of characters."""
    return F.ascii(pair) * 128 + F.ascii(F.substring(pair, 2, 1))


def _ordinary(text: Column) -> Column:
    """The strings beside the patterns' matches, without long ones that hold letters: they may be secrets themselves."""
    rest = text
    for _, pattern, _, _ in PATTERNS:
        rest = F.regexp_replace(rest, pattern, " ")
    strings = F.regexp_extract_all(rest, F.lit(f"({CANDIDATE}+)"), F.lit(1))
    return F.filter(strings, lambda s: (F.length(s) < CANDIDATE_LENGTH) | ~s.rlike("[A-Za-z]"))


def _kind_chances() -> list[float]:
    """The chance of each kind of character after each kind, row by row, in the usual strings."""
    kind = {c: k for k, kinds in enumerate(KINDS) for c in kinds}
    counts = [[0.3] * len(KINDS) for _ in KINDS]
    for value in USUAL:
        for first, second in pairwise(value):
            counts[kind[first]][kind[second]] += 1
    return [n / sum(row) for row in counts for n in row]


def train_models(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE) -> DataFrame:
    """(pair, gain): the log-likelihood ratio that each character pair adds for randomness; at most 68 ** 2 rows."""
    share = min(1.0, sample / max(docs.count(), 1))
    draw = F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit(STEPS))
    drawn = docs.where(draw < max(1, round(STEPS * share))).select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    random = drawn.select(F.explode(pattern_spans(F.col("text"))).alias("span")).select(F.col("span.value").alias("value"), F.lit(1).alias("random"))
    ordinary = drawn.select(F.explode(_ordinary(F.col("text"))).alias("value"), F.lit(0).alias("random"))
    pairs = random.union(ordinary).where("length(value) >= 2").select("random", F.explode(_pairs(F.col("value"))).alias("pair"))
    counts = pairs.groupBy("pair").agg(F.sum("random").alias("r"), F.sum(1 - F.col("random")).alias("o"))
    # Keys are drawn from letters and digits mostly; other characters are rarer.
    even = [(1 / 64 if c.isalnum() else 1 / 160 if c != " " else 0.001) for c in f"{ALPHABET} "]
    letters = F.array(
        *[
            F.struct(F.lit(c).alias("c"), F.lit(k).alias("kind"), F.lit(1 / len(kind)).alias("within"), F.lit(e).alias("even"))
            for (c, k, kind), e in zip(((c, k, kind) for k, kind in enumerate(KINDS) for c in kind), even, strict=True)
        ]
    )
    grid = docs.sparkSession.range(1).select(F.explode(letters).alias("a")).select("a", F.explode(letters).alias("b"))
    grid = grid.select(F.col("a.c").alias("first"), F.col("b.c").alias("second"), F.col("a.kind").alias("kind"), "b")
    filled = grid.withColumn("pair", F.concat("first", "second")).join(counts, "pair", "left").na.fill(0, ["r", "o"])
    after_any = F.sum("r").over(Window.partitionBy("second")) + 0.5
    anywhere = after_any / (F.sum("r").over(Window.partitionBy()) + 0.5 * (len(ALPHABET) + 1))
    learned = (F.col("r") + BACKOFF * anywhere) / (F.sum("r").over(Window.partitionBy("first")) + BACKOFF)
    random_chance = EVEN_SHARE * F.col("b.even") + (1 - EVEN_SHARE) * learned
    chances = F.array(*[F.lit(c) for c in _kind_chances()])
    usual = F.get(chances, F.col("kind") * len(KINDS) + F.col("b.kind")) * F.col("b.within")
    seen = (F.col("o") + USUAL_BACKOFF * usual) / (F.sum("o").over(Window.partitionBy("first")) + USUAL_BACKOFF)
    ordinary_chance = USUAL_SHARE * usual + (1 - USUAL_SHARE) * seen
    return filled.select("pair", (F.log(random_chance) - F.log(ordinary_chance)).alias("gain"))


def _random_stretches(value: Column, gains: Column) -> Column:
    """(start, end) of the stretches of a string that the models find random.

    The string is cut before every run of ``+/_=-``.  Of all ways to call each part
    ordinary or random, the one with the highest sum is taken: random parts add what
    their gains exceed ``LIMIT`` by, and each change costs ``PASSAGE``, save into a part that is long by itself.  Where that
    leaves no stretch long enough, the string counts as a whole.
    """
    spans = "array<struct<start:int,end:int>>"
    none = F.expr(f"CAST(array() AS {spans})")
    span = lambda start, end: F.array(F.struct(start.cast("int").alias("start"), end.cast("int").alias("end")))

    def gain(text: Column) -> Column:
        pairs = F.when(F.length(text) > 1, _pairs(text)).otherwise(F.array().cast("array<string>"))
        return F.aggregate(pairs, F.lit(0.0), lambda s, pair: s + F.get(gains, _place(pair)))

    def measured(parts: Column) -> Column:
        """Length, number of leading marks, and excess of the marks (with the pairs that join them) and of the rest."""

        def one(part: Column, i: Column) -> Column:
            rest = F.regexp_replace(part, "^[^A-Za-z0-9]+", "")
            marks = F.length(part) - F.length(rest)
            head = F.concat(F.coalesce(F.substring(F.get(parts, i - 1), -1, 1), F.lit("")), F.substring(part, F.lit(1), marks + 1))
            return F.struct(
                F.length(part).alias("size"),
                marks.alias("marks"),
                (gain(head) - LIMIT * marks).alias("head"),
                (gain(rest) - LIMIT * F.length(rest)).alias("rest"),
            )

        return F.transform(parts, one)

    def state(at: Column, plain: Column, before: Column, secret: Column, start: Column, closed: Column) -> Column:
        """Best sums with the last part ordinary or random, the spans closed so far in each case, and the open one's start."""
        return F.struct(
            at.cast("int").alias("at"), plain.alias("plain"), before.alias("before"),
            secret.alias("secret"), start.cast("int").alias("start"), closed.alias("closed"),
        )

    def step(s: Column, part: Column) -> Column:
        stays_plain = (s["at"] == 0) | (s["plain"] >= s["secret"] - PASSAGE)
        # A part that is long enough by itself is judged like a whole string.
        begun = s["plain"] - F.when(part["size"] - part["marks"] >= CANDIDATE_LENGTH, 0.0).otherwise(PASSAGE)
        stays_secret = (s["at"] == 0) | (s["secret"] + part["head"] >= begun)
        return state(
            s["at"] + part["size"],
            F.when(stays_plain, s["plain"]).otherwise(s["secret"] - PASSAGE),
            F.when(stays_plain, s["before"]).otherwise(F.concat(s["closed"], span(s["start"], s["at"]))),
            F.when(stays_secret, s["secret"] + part["head"]).otherwise(begun) + part["rest"],
            F.when(stays_secret, s["start"]).otherwise(s["at"] + part["marks"]),
            F.when(stays_secret, s["closed"]).otherwise(s["before"]),
        )

    def chosen(parts: Column) -> Column:
        zero = F.lit(0.0)
        ends = lambda s: F.when(s["secret"] > s["plain"], F.concat(s["closed"], span(s["start"], s["at"]))).otherwise(s["before"])
        best = F.aggregate(parts, state(F.lit(0), zero, none, zero, F.lit(0), none), step, ends)
        long = F.filter(best, lambda s: s["end"] - s["start"] >= CANDIDATE_LENGTH)
        total = F.aggregate(parts, zero, lambda t, part: t + part["head"] + part["rest"])
        return F.when(F.size(long) > 0, long).when(total > 0, span(F.lit(0), F.length(value))).otherwise(none)

    parts = F.regexp_extract_all(value, F.lit("([^A-Za-z0-9]*[A-Za-z0-9]+|[^A-Za-z0-9]+)"), F.lit(1))
    # An array of one element names a value, so that it is computed once.
    return F.flatten(F.transform(F.transform(F.array(parts), measured), chosen))


def model_spans(text: Column, gains: Column) -> Column:
    """Spans of long strings, or stretches of them, that the models find random."""
    pattern = f"()({CANDIDATE}{{{CANDIDATE_LENGTH},}})"

    def stretches(found: Column) -> Column:
        def placed(part: Column) -> Column:
            return F.struct(
                (found["start"] + part["start"]).alias("start"),
                F.lit("random").alias("kind"),
                (found["start"] + part["end"]).alias("end"),
                F.substring(found["value"], part["start"] + 1, part["end"] - part["start"]).alias("value"),
            )

        return F.transform(_random_stretches(found["value"], gains), placed)

    empty = F.expr("CAST(array() AS array<struct<start:int,kind:string,end:int,value:string>>)")
    found = _found(text, "random", pattern, 0, CANDIDATE_LENGTH)
    return F.when(text.rlike(pattern), F.flatten(F.transform(found, stretches))).otherwise(empty)


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` as (doc_id, text, spans, row).

    ``spans`` holds (start, kind, end, value) by start and then by kind in the
    order assign, access, hex, random; a random string that overlaps a pattern's
    span is left out.  ``row`` holds the original columns.
    """
    models = cut_lineage(train_models(docs, id_col, text_col)).select(_place(F.col("pair")).alias("id"), "gain")
    places = docs.sparkSession.range(1 << 14).join(models, "id", "left").na.fill(0.0, ["gain"])
    gains = places.agg(F.transform(F.array_sort(F.collect_list(F.struct("id", "gain"))), lambda p: p["gain"]).alias("gains"))
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    ).join(F.broadcast(gains))
    base = rows.withColumn("base", pattern_spans(F.col("text"))).withColumn("more", model_spans(F.col("text"), F.col("gains")))
    apart = F.filter("more", lambda m: ~F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))
    rank = F.array(*[F.lit(k) for k in ("assign", "access", "hex", "random")])

    def order(a: Column, b: Column) -> Column:
        by_kind = F.array_position(rank, a["kind"]) - F.array_position(rank, b["kind"])
        return F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(by_kind.cast("int"))

    return base.select("doc_id", "text", F.array_sort(F.concat("base", apart), order).alias("spans"), "row")


def mask_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``MASKED``; all other columns stay."""
    found = scan(docs, id_col, text_col)

    def step(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        before = F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"])
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(fresh, F.concat(state["out"], before, F.lit(MASKED))).otherwise(state["out"]).alias("out"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = F.aggregate("spans", start, step, lambda s: F.concat(s["out"], F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    masked = F.when(F.size("spans") > 0, rest).otherwise(F.col(f"row.`{text_col}`"))
    return found.select(*[masked.alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns])
