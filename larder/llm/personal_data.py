"""Find and mask personal data with weakly supervised span labelling.

Patterns propose spans. For each span several labelers vote on whether it is
personal data: its format, a gazetteer of known endings and prefixes, the words
before it and the characters around it. Expectation-maximisation estimates how
reliable each labeler is, without any hand-made labels, and gives each span a
probability. A logistic classifier learns from these and decides on the spans
that the strict patterns alone don't settle.

All work on texts is done by DataFrame functions. Votes and features have few
values, so spans are counted by them, and the estimates need only those counts.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.workspace import staged

#: In the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "secret")

#: Spans of one text that are worked on as one array, so that time grows with their number.
CHUNK = 256

LOCAL = "[A-Za-z0-9._%+-]"
HOST = "[A-Za-z0-9-]"
PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


@dataclass(frozen=True)
class Pattern:
    """A way to propose spans. Strict ones are personal data by definition.

    Patterns start only where a run of their characters starts and never give
    back what they have matched, so long runs take time in proportion. `needs`
    is a cheaper pattern that must occur in the text.
    """

    kind: str
    strict: bool
    needs: str
    pattern: str


PATTERNS = (
    Pattern("email", True, "@", rf"(?:\G|(?<!{LOCAL})){LOCAL}++@{HOST}++(?:\.{HOST}++)++"),
    Pattern("ip", True, r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    Pattern("card", True, "[0-9]", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])"),
    Pattern("phone", True, r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]"),
    # "jo (at) example (dot) com", "jo at example dot com"
    Pattern(
        "email",
        False,
        r"[\[(]at[\])]| dot ",
        rf"(?<!{LOCAL}){LOCAL}{{1,64}}+(?: ?[\[(]at[\])] ?| at ){HOST}{{1,63}}+(?:(?: ?[\[(]dot[\])] ?| dot |\.){HOST}{{2,63}}+)++",
    ),
    # "(030) 555-0142", "555 010 0142"
    Pattern(
        "phone",
        False,
        r"[0-9][ .-][0-9]",
        r"(?<![0-9A-Za-z.+-])(?<![0-9)] )\(?[0-9]{2,5}\)?[ .-][0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9A-Za-z])(?![ .-][0-9])",
    ),
    # "password=...", "token: ..."
    Pattern(
        "secret",
        False,
        "[=:]",
        r"(?<![A-Za-z])(?i:password|passwd|secret|token|api[_-]?key)[\"']?\s{0,3}[:=]\s{0,3}[\"']?[A-Za-z0-9_/+-]{8,}+",
    ),
)

#: Endings of mail hosts, and first digits of calling codes and of cards.
HOST_ENDINGS = "com org net edu gov io info eu uk de fr es it nl be ch at pl pt se dk fi no ie us ca au jp in br mx"
CALLING_CODES = r"^\+(?:1|7|20|27|3[0-9]|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])"
CARD_ISSUERS = "^(?:4|5[1-5]|2[2-7]|3[47]|6)"
#: Words before a span that speak for or against personal data.
FOR = r"(?:e-?mail|contact|write to|phone|tel|call|fax|mobile|card|visa|host|server|address|login|courriel|correo|telefon|teléfono|téléphone)[^a-z0-9]*$"
AGAINST = r"(?:isbn|issn|doi|version|order|item|part|page|chapter|figure|section|nr|no)[^a-z0-9]*$"

LABELERS = ("format", "gazetteer", "context", "surroundings")
#: Of the votes: abstains, no, yes.
VOTES = (-1, 0, 1)
FEATURES = (*(f"{name}_{said}" for name in LABELERS for said in ("no", "yes")), *(f"is_{k}" for k in KINDS), "long", "mostly_digits")


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _valid(kind: str, found: Column) -> Column:
    """Whether a strict pattern's match counts; if not it is dropped."""
    if kind == "ip":
        return found.rlike(rf"^{PART}\.{PART}\.{PART}\.{PART}$")
    if kind == "card":
        return F.call_function("luhn_check", _digits(found))
    if kind == "phone":
        return F.length(_digits(found)).between(8, 15)
    return F.lit(True)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _chunks(items: Column) -> Column:
    """An array cut into arrays of CHUNK items; an empty one gives one empty chunk."""
    last = lambda xs: F.floor(F.greatest(F.size(xs) - 1, F.lit(0)) / CHUNK).cast("int")
    return _let(items, lambda xs: F.transform(F.sequence(F.lit(0), last(xs)), lambda i: F.slice(xs, i * CHUNK + 1, CHUNK)))


def _running(numbers: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Each number joined with all before it: running sums, maxima or minima.

    An array that grows is copied at every step, so only chunks grow number by
    number. Their totals are then carried from chunk to chunk.
    """
    none = F.array().cast("array<int>")
    latest = lambda done: F.try_element_at(done, F.lit(-1))
    add = lambda done, n: F.concat(done, F.array(F.coalesce(join(latest(done), n), n)))

    def carried(chunks: Column) -> Column:
        totals = F.aggregate(F.transform(chunks, latest), none, add)
        before = F.concat(F.array(F.lit(None).cast("int")), totals)
        raised = lambda chunk, total: F.transform(chunk, lambda n: F.coalesce(join(total, n), n))
        return F.flatten(F.zip_with(chunks, F.slice(before, 1, F.size(chunks)), raised))

    return _let(F.transform(_chunks(numbers), lambda chunk: F.aggregate(chunk, none, add)), carried)


def _spans(p: Pattern, matches: Column, gaps: Column) -> Column:
    """Matches with their places in code points, and what stands around them."""
    lengths = F.zip_with(matches, F.slice(gaps, 1, F.size(matches)), lambda found, before: F.length(before) + F.length(found))
    ends = _running(lengths, lambda total, n: total + n)
    parts = F.arrays_zip(matches.alias("found"), gaps.alias("before"), F.slice(gaps, 2, F.size(gaps)).alias("after"), ends.alias("end"))

    def span(part: Column) -> Column:
        return F.struct(
            F.lit(p.kind).alias("kind"),
            (part["end"] - F.length(part["found"])).alias("start"),
            part["end"].alias("end"),
            F.lit(p.strict).alias("strict"),
            part["found"].alias("found"),
            F.lower(F.substring(part["before"], -24, 24)).alias("before"),
            F.substring(part["after"], 1, 1).alias("after"),
        )

    every = F.transform(F.slice(parts, 1, F.size(matches)), span)
    return F.filter(every, lambda s: _valid(p.kind, s["found"])) if p.strict else every


def _vote(yes: Column, no: Column) -> Column:
    return F.when(no, 0).when(yes, 1).otherwise(-1).cast("tinyint")


def _labelled(s: Column) -> Column:
    """A span with its labelers' votes and its features."""
    kind, found = s["kind"], s["found"]
    ending = F.lower(F.regexp_extract(found, r"([A-Za-z0-9-]+)$", 1))
    known = (
        F.when(kind == "email", ending.isin(*HOST_ENDINGS.split()))
        .when(kind == "ip", ~found.rlike(r"^(?:0|127|255)\."))
        .when(kind == "card", found.rlike(CARD_ISSUERS))
        .when((kind == "phone") & found.startswith("+"), found.rlike(CALLING_CODES))
    )
    value = F.regexp_extract(found, r"([A-Za-z0-9_/+-]+)$", 1)
    good = s["strict"] | F.when(kind == "secret", value.rlike("[0-9]") & (F.length(value) >= 12)).when(
        kind == "phone", F.length(_digits(found)).between(10, 12)
    ).otherwise(F.lit(True))
    touching = F.concat(F.substring(s["before"], -1, 1), s["after"]).rlike(r"[\p{L}0-9$€£#]")
    return F.struct(
        kind.alias("kind"),
        s["start"].alias("start"),
        s["end"].alias("end"),
        s["strict"].alias("strict"),
        _vote(good, ~good).alias("format"),
        _vote(F.coalesce(known, F.lit(False)), ~F.coalesce(known, F.lit(True))).alias("gazetteer"),
        _vote(s["before"].rlike(FOR), s["before"].rlike(AGAINST)).alias("context"),
        _vote(~touching, touching).alias("surroundings"),
        (F.length(found) >= 16).alias("long"),
        (F.length(_digits(found)) * 2 > F.length(found)).alias("mostly_digits"),
    )


def propose(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add `proposed`, the spans of all patterns with votes and features."""
    ids = range(len(PATTERNS))
    body = F.coalesce(F.col("`body`"), F.lit(""))
    rows = docs.select(F.struct(*(f"`{c}`" for c in docs.columns)).alias("doc"), F.col(text).alias("body"))
    # One select for each step, so that no pattern is searched for twice.
    rows = rows.select(
        "*", *(F.when(body.rlike(p.needs), F.regexp_extract_all(body, F.lit(p.pattern), F.lit(0))).alias(f"m{i}") for i, p in zip(ids, PATTERNS))
    )
    rows = rows.select("doc", *(f"m{i}" for i in ids), *(F.when(F.size(f"m{i}") > 0, F.split("body", p.pattern, -1)).alias(f"g{i}") for i, p in zip(ids, PATTERNS)))
    found = [F.when(F.col(f"g{i}").isNotNull(), _spans(p, F.col(f"m{i}"), F.col(f"g{i}"))) for i, p in zip(ids, PATTERNS)]
    rows = rows.select("doc", F.flatten(F.array_compact(F.array(*found))).alias("proposed"))
    return rows.select("doc", F.transform("proposed", _labelled).alias("proposed"))


def estimate(counts: list[dict], rounds: int = 50) -> list[float]:
    """Probability that spans with given votes are personal data.

    Each labeler has its own chance of every vote for personal and for other
    spans, and each kind its own share of personal ones. Both start from the
    belief that labelers are right more often than not.
    """
    sure = [1 + sum(c[n] == 1 for n in LABELERS) for c in counts]
    belief = [yes / (yes + 1 + sum(c[n] == 0 for n in LABELERS)) for yes, c in zip(sure, counts)]
    for _ in range(rounds):
        weight = {y: [c["count"] * (b if y else 1 - b) for c, b in zip(counts, belief)] for y in (0, 1)}
        chance = {}
        for name in LABELERS:
            for y in (0, 1):
                votes = {v: 4.0 if v == y else 1.0 for v in VOTES}
                for c, w in zip(counts, weight[y]):
                    votes[c[name]] += w
                chance[name, y] = {v: n / sum(votes.values()) for v, n in votes.items()}
        share = {}
        for kind in KINDS:
            ours = [i for i, c in enumerate(counts) if c["kind"] == kind]
            yes = 1 + sum(weight[1][i] for i in ours)
            share[kind] = yes / (yes + 1 + sum(weight[0][i] for i in ours))
        belief = []
        for c in counts:
            odds = math.log(share[c["kind"]] / (1 - share[c["kind"]]))
            odds += sum(math.log(chance[n, 1][c[n]] / chance[n, 0][c[n]]) for n in LABELERS)
            belief.append(1 / (1 + math.exp(-max(-30.0, min(30.0, odds)))))
    return belief


def _features(c: dict) -> list[float]:
    votes = [float(c[name] == said) for name in LABELERS for said in (0, 1)]
    return [*votes, *(float(c["kind"] == k) for k in KINDS), float(c["long"]), float(c["mostly_digits"])]


def train(proposed: DataFrame, steps: int = 300) -> dict[str, float]:
    """Weights of the span classifier, by feature, with the constant as `bias`.

    What reaches the driver are counts by votes, kind and features: at most a few
    thousand rows, whatever the size of the corpus.
    """
    spans = proposed.select(F.inline("proposed"))
    counts = [r.asDict() for r in spans.groupBy("kind", *LABELERS, "long", "mostly_digits").count().collect()]
    counts.sort(key=lambda c: tuple(map(str, c.values())))
    belief, rows = estimate(counts), [[*_features(c), 1.0] for c in counts]
    # Equal patterns weigh by the root of their number, so that rare forms count.
    size = [math.sqrt(c["count"]) for c in counts]
    weights = [0.0] * (len(FEATURES) + 1)
    for _ in range(steps if counts else 0):
        slope = [0.02 * w for w in weights]
        for x, b, n in zip(rows, belief, size):
            off = n / sum(size) * (1 / (1 + math.exp(-sum(w * v for w, v in zip(weights, x)))) - b)
            slope = [s + off * v for s, v in zip(slope, x)]
        weights = [w - 2.0 * s for w, s in zip(weights, slope)]
    return dict(zip((*FEATURES, "bias"), weights))


def _chosen(weights: dict[str, float]) -> Column:
    """Strict spans, and others that the classifier takes and that touch no strict one."""

    def score(s: Column) -> Column:
        total = F.lit(weights["bias"])
        for name in LABELERS:
            total += F.when(s[name] == 0, weights[f"{name}_no"]).when(s[name] == 1, weights[f"{name}_yes"]).otherwise(0.0)
        for kind in KINDS:
            total += F.when(s["kind"] == kind, weights[f"is_{kind}"]).otherwise(0.0)
        for name in ("long", "mostly_digits"):
            total += F.when(s[name], weights[name]).otherwise(0.0)
        return total

    def free(spans: Column) -> Column:
        """Of spans by start, the strict ones and those that overlap none of them."""
        reached = _running(F.transform(spans, lambda s: F.when(s["strict"], s["end"]).otherwise(0)), F.greatest)
        starts = F.transform(F.reverse(spans), lambda s: F.when(s["strict"], s["start"]).otherwise(2**31 - 1))
        places = F.arrays_zip(spans.alias("span"), reached.alias("reached"), F.reverse(_running(starts, F.least)).alias("next"))
        alone = lambda p: (p["reached"] <= p["span"]["start"]) & (p["next"] >= p["span"]["end"])
        return F.transform(F.filter(places, lambda p: p["span"]["strict"] | alone(p)), lambda p: p["span"])

    place = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).cast("int")
    fields = lambda s: [s[n].alias(n) for n in ("start", "end", "kind", "strict")]
    taken = F.sort_array(F.transform(F.filter("proposed", lambda s: s["strict"] | (score(s) > 0)), lambda s: F.struct(*fields(s))))
    mixed = F.exists("proposed", lambda s: ~s["strict"])
    chosen = F.when(mixed, _let(taken, free)).otherwise(taken)
    return F.sort_array(F.transform(chosen, lambda s: F.struct(place(s).alias("place"), *fields(s))))


def find_personal_data(docs: DataFrame, text: str = "text", weights: dict[str, float] | None = None) -> DataFrame:
    """Documents as a struct `doc`, with the `spans` that hold personal data.

    Spans are sorted by kind as in KINDS, then by start; start and end count code
    points, and `strict` marks those of the strict patterns. Without `weights`
    the classifier is trained on these documents first. A null text has no spans;
    an empty table gives none.
    """
    proposed = propose(docs, text)
    if weights is None:
        proposed = staged(proposed, "personal-data")  # searched once, to learn and to choose
        weights = train(proposed)
    return proposed.select("doc", _chosen(weights).alias("spans"))


def _masked(body: Column, spans: Column) -> Column:
    """The text with its spans replaced; where spans overlap, the first one's mark stands for both."""
    by_start = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def marked(spans: Column) -> Column:
        reached = _running(F.transform(spans, lambda s: s["end"]), F.greatest)
        before = F.concat(F.array(F.lit(0)), reached)
        parts = F.arrays_zip(spans.alias("span"), before.alias("from"))
        return _let(F.slice(parts, 1, F.size(spans)), lambda parts: F.concat(F.array_join(F.transform(_chunks(parts), piece), ""), rest(reached)))

    def piece(parts: Column) -> Column:
        """The text from where one chunk of spans begins, with marks. To find a place in a
        text Spark counts its characters, so spans are looked up in the chunk's own text."""
        begin, end = parts[0]["from"], F.array_max(F.transform(parts, lambda p: p["span"]["start"]))

        def replaced(own: Column) -> Column:
            kept = lambda p: F.substring(own, p["from"] - begin + 1, F.greatest(p["span"]["start"] - p["from"], F.lit(0)))
            mark = lambda p: F.when(p["span"]["start"] >= p["from"], F.concat(F.lit("["), F.upper(p["span"]["kind"]), F.lit("]"))).otherwise("")
            return F.array_join(F.transform(parts, lambda p: F.concat(kept(p), mark(p))), "")

        return _let(F.substring(body, begin + 1, F.greatest(end - begin, F.lit(0))), replaced)

    rest = lambda reached: F.substring(body, F.element_at(reached, -1) + 1, F.length(body))
    return F.when(F.size(spans) > 0, _let(by_start, marked)).otherwise(body)


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with each span of personal data replaced by its kind, as in [EMAIL]."""
    masked = _masked(F.col("doc")[text], F.col("spans"))
    return find_personal_data(docs, text).select(*(masked.alias(c) if c == text else F.col("doc")[c].alias(c) for c in docs.columns))


def personal_data_report(spark: SparkSession, base: str) -> DataFrame:
    """Per document: personal data by kind, a digest of the strict spans, and all spans."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    proposed = propose(docs).select(F.struct("doc.doc_id").alias("doc"), "proposed")
    proposed = staged(proposed, "personal-data")
    found = proposed.select("doc.doc_id", _chosen(train(proposed)).alias("spans"))
    strict = F.filter("spans", lambda s: s["strict"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(number, KINDS[:4]), F.sha2(listed(strict), 256).alias("base_sha256"), listed("spans").alias("spans")
    )
