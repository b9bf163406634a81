"""Personal data in documents: fixed formats, and identifiers learned from context.

E-mail addresses, IP addresses, card and phone numbers are found by their
format. They are also the seeds of a search for identifiers of other formats:
the words before them become patterns, patterns are scored by how many of the
things that follow them are known identifiers, and those things by their
patterns, in turns. What follows a pattern of high score is reported too.

Everything is DataFrame expressions; no text leaves the JVM or is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relayline.session import new_work_dir

# The formats. A run that cannot start a match is skipped as a whole, and runs
# never give back what they took, so long texts take linear time.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?+[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def _other_format(taken: str = "") -> str:
    """The pattern of what may be an identifier of another format.

    That is a word with an at-sign, or words with digits, each a single space
    after the last, up to one that ends in a punctuation mark. Words with a
    character of ``taken`` are no part of it.
    """
    with_digit = rf"[^\s0-9@{taken}]*+[0-9][^\s@{taken}]*+(?!\S)"
    return rf"(?<!\S)(?:[^\s@{taken}]*+@[^\s{taken}]*+(?!\S)|{with_digit}(?:(?<=[\p{{L}}0-9)])\x20{with_digit})*+)"


OTHER = _other_format()
TAKEN = "\0"  # stands for the characters of known identifiers
BETWEEN = _other_format(r"\x00")

KINDS = ["email", "ip", "card", "phone"]
CONTEXT = 48  # characters before an identifier in which its two words of context lie


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Whether every second digit from the right, doubled and cast out nines, makes the sum a multiple of ten."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda digit: F.coalesce(digit.try_cast("int"), F.lit(0)))
    doubled = F.transform(values, lambda value, i: F.when(i % 2 == 0, value).when(value > 4, value * 2 - 9).otherwise(value * 2))
    return F.aggregate(doubled, F.lit(0), lambda total, value: total + value) % 10 == 0


def _small_parts(ip: Column) -> Column:
    return F.forall(F.split(ip, r"\."), lambda part: F.length(F.regexp_replace(part, "^0+(?=.)", "")) <= 3) & F.forall(
        F.split(ip, r"\."), lambda part: F.coalesce(F.substring(F.concat(F.lit("00"), part), -3, 3).try_cast("int"), F.lit(999)) <= 255
    )


def spans(text: Column, pattern: str, possible: Column) -> Column:
    """All matches of a pattern from left to right, as structs of start, end (exclusive, in characters) and text.

    ``possible`` is a cheap condition without which there is no match.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # The text between matches has their distances.
    pairs = F.arrays_zip(found.alias("match"), F.slice(F.split(text, pattern, -1), 1, F.size(found)).alias("gap"))
    empty = F.array().cast("array<struct<start:int,end:int,match:string>>")

    def add(done: Column, pair: Column) -> Column:
        start = F.coalesce(F.try_element_at(done, F.lit(-1))["end"], F.lit(0)) + F.length(pair["gap"])
        new = F.struct(start.alias("start"), (start + F.length(pair["match"])).alias("end"), pair["match"].alias("match"))
        return F.concat(done, F.array(new))

    return F.when(possible, F.aggregate(pairs, empty, add)).otherwise(empty)


def _context(text: Column, start: Column) -> Column:
    """The two words before a place, without case and digits; empty if there are fewer."""
    before = F.substring(text, F.greatest(start - CONTEXT, F.lit(0)) + 1, F.least(start, F.lit(CONTEXT)))
    return F.regexp_replace(F.lower(F.regexp_extract(before, r"(?:^|\s)(\S+\s+\S+)\s*$", 1)), r"[0-9]+|\s+", " ")


def _known_spans(text: Column) -> dict[str, Column]:
    def n_digits(span: Column) -> Column:
        return F.length(_digits(span["match"]))

    has_digit = text.rlike("[0-9]")
    return {
        "email": spans(text, EMAIL, F.contains(text, F.lit("@"))),
        "ip": F.filter(spans(text, IP, text.rlike(r"[0-9]\.[0-9]")), lambda span: _small_parts(span["match"])),
        "card": F.filter(
            spans(text, CARD, has_digit), lambda span: n_digits(span).between(12, 19) & _passes_luhn(_digits(span["match"]))
        ),
        "phone": F.filter(spans(text, PHONE, F.contains(text, F.lit("+"))), lambda span: n_digits(span).between(9, 15)),
    }


def _overlap(one: Column, other: Column) -> Column:
    return (one["start"] < other["end"]) & (other["start"] < one["end"])


def _may_be_identifier(span: Column) -> Column:
    return (F.length(_digits(span["match"])) >= 5) | F.contains(span["match"], F.lit("@"))


def _other_spans(text: Column, known: Column) -> Column:
    """What may be an identifier of another format, outside the known ones."""

    def outside(run: Column) -> Column:
        def take(rest: Column, span: Column) -> Column:
            start = F.greatest(span["start"], run["start"])
            size = F.least(span["end"], run["end"]) - start
            return F.overlay(rest, F.repeat(F.lit(TAKEN), size), start - run["start"] + 1, size)

        rest = F.aggregate(F.filter(known, lambda span: _overlap(span, run)), run["match"], take)
        return F.transform(
            spans(rest, BETWEEN, F.lit(True)),
            lambda span: F.struct(
                (span["start"] + run["start"]).alias("start"), (span["end"] + run["start"]).alias("end"), span["match"].alias("match")
            ),
        )

    runs = F.filter(spans(text, OTHER, text.rlike("[0-9@]")), _may_be_identifier)
    apart = F.transform(runs, lambda run: F.when(F.exists(known, lambda span: _overlap(span, run)), outside(run)).otherwise(F.array(run)))
    return F.filter(F.flatten(apart), _may_be_identifier)


def _written(df: DataFrame, name: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _listed(found: Column) -> Column:
    """Spans as ``kind:start:end``, by start and then kind, joined with commas."""
    ordered = F.array_sort(F.transform(found, lambda span: F.struct(span["start"], span["kind"], span["end"])))
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(ordered, lambda span: F.concat_ws(":", F.get(names, span["kind"]), span["start"], span["end"])), ",")


def confident_patterns(mentions: DataFrame, rounds: int, least_seeds: int, least_score: float) -> DataFrame:
    """The contexts after which identifiers of one kind stand: ``context, kind``.

    ``mentions`` has the distinct ``context`` and ``match`` pairs with the
    ``kind`` of known identifiers, null for others. A context scores, per kind,
    the mean score of what follows it; a known identifier has score 1, another
    the mean score of its contexts.
    """
    seeds = mentions.filter("kind IS NOT NULL").select("context", "match", "kind", F.lit(1.0).alias("score"))
    totals = mentions.groupBy("context").agg(F.count(F.lit(1)).alias("followers"))
    scored = seeds
    for number in range(rounds):
        patterns = scored.groupBy("context", "kind").agg(
            F.sum("score").alias("sum"), F.sum((F.col("score") == 1).cast("int")).alias("seeds")
        )
        patterns = patterns.join(totals, "context").select("context", "kind", "seeds", (F.col("sum") / F.col("followers")).alias("score"))
        patterns = _written(patterns.filter(F.col("seeds") >= least_seeds), "patterns")
        if number < rounds - 1:
            others = mentions.filter("kind IS NULL").select("context", "match").join(patterns.select("context", "kind", "score"), "context")
            means = others.groupBy("match", "kind").agg((F.avg("score") * F.lit(0.999)).alias("score"))
            others = others.select("context", "match", "kind").join(means, ["match", "kind"]).select("context", "match", "kind", "score")
            scored = seeds.unionByName(others)
    best = patterns.filter(F.col("score") >= least_score).groupBy("context")
    return best.agg(F.max(F.struct("score", "kind"))["kind"].alias("kind"))


def find_personal_data(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rounds: int = 3,
    least_seeds: int = 5,
    least_score: float = 0.8,
) -> DataFrame:
    """The personal data in every document.

    Returns one row per document row: the id, ``n_email``, ``n_ip``,
    ``n_card`` and ``n_phone`` (matches of the fixed formats), ``base_sha256``
    (digest of their list) and ``spans`` (the list with what context added):
    ``kind:start:end`` by start and kind, joined with commas, in characters,
    end exclusive. An identifier learned from context has at least five digits,
    in one word or in neighbouring ones, or an at-sign, and follows a pattern that ``least_seeds`` different known
    ones follow and that scores ``least_score`` after ``rounds`` rounds.

    Null and empty texts have no spans; rows that repeat an id have their own results.
    """
    text = F.col("text")
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    known = texts.withColumns(_known_spans(text)).withColumn("known", F.concat(*KINDS))
    known = known.withColumn("other", _other_spans(text, F.col("known")))

    def mention(kind: int | None):
        return lambda span: F.struct(
            span["start"].cast("long").alias("start"),
            span["end"].cast("long").alias("end"),
            F.lit(kind).cast("int").alias("kind"),
            _context(text, span["start"]).alias("context"),
            F.xxhash64(span["match"]).alias("match"),
        )

    base = F.concat(*(F.transform(name, mention(kind)) for kind, name in enumerate(KINDS)))
    # Rows are numbered once and written, so the number holds for the joins below.
    found = _written(
        known.select(F.monotonically_increasing_id().alias("row"), "id", base.alias("base"), F.transform("other", mention(None)).alias("other")),
        "personal-data",
    )
    others = found.select("row", F.explode("other").alias("span")).select("row", "span.*").filter("context <> ''")
    seeds = found.select(F.explode("base").alias("span")).select("span.*").filter("context <> ''")
    mentions = _written(seeds.unionByName(others.drop("row")).select("context", "match", "kind").distinct(), "mentions")
    patterns = confident_patterns(mentions, rounds, least_seeds, least_score)
    added = others.drop("kind").join(patterns, "context").groupBy("row").agg(F.collect_list(F.struct("start", "end", "kind")).alias("added"))

    plain = F.transform("base", lambda span: F.struct(span["start"].alias("start"), span["end"].alias("end"), span["kind"].alias("kind")))
    kinds = F.transform("base", lambda span: span["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{name}") for kind, name in enumerate(KINDS)]
    none = F.array().cast("array<struct<start:bigint,end:bigint,kind:int>>")
    return found.join(added, "row", "left").select(
        F.col("id").alias(id_col),
        *counts,
        F.sha2(_listed(plain), 256).alias("base_sha256"),
        _listed(F.concat(plain, F.coalesce("added", none))).alias("spans"),
    )
