"""Personal data found by rules and by weakly supervised labelers.

Four kinds have exact patterns (the base).  Other suspicious tokens get votes of three
labelers: their shape, a gazetteer of words that announce a secret or a number, and their
context.  Expectation-maximisation over the votes estimates how reliable each labeler is;
the resulting labels train a logistic span classifier, which decides on every such token.
Votes are counted by pattern, so fitting sees a few dozen rows whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log, prod

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carerisk.llm.staging import staged
from carerisk.sources.tables import read_table

#: Base kinds in the order in which spans are listed.  `\\G` and the look-behind keep the scan
#: linear: a match begins where a run of its characters does, or where the last match ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

#: A character without which a kind can't occur.
NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}

#: Words that announce a secret or an identity number.
GAZETTEER = ("account", "apikey", "auth", "bearer", "iban", "id", "key", "number", "passport", "password", "secret", "ssn", "token")

_WORDS, _ASSIGNED = f"(?i:{'|'.join(GAZETTEER)})", r"(?<=[=:] ?[\"']?)"
_IBAN, _DIGIT_GROUPS = r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?", r"[0-9]{2,20}(?:[ -][0-9]{2,20}){1,8}"
_VALUE = r"[A-Za-z0-9/+=_-]++(?:[!@#$%^&*.?~]++[A-Za-z0-9/+=_-]++)*+"

#: Values with a digit after an assignment or a word of the gazetteer, and anything assigned to a password.
ANNOUNCED = (rf"(?<![A-Za-z0-9/+_-])(?=[A-Za-z0-9/+_])(?!//|{_WORDS}\b)(?:"
             rf"(?:{_ASSIGNED}|(?<=\b{_WORDS}[^A-Za-z0-9\n]{{1,4}}))(?=[^0-9\s\"']*+[0-9])"
             rf"(?:(?:{_IBAN}|{_DIGIT_GROUPS})(?![A-Za-z0-9/+=_-])|(?=[^\s\"']{{6}}){_VALUE})"
             rf"|{_ASSIGNED}(?<=(?i:password)[\"']? ?[=:] ?[\"']?)(?=[^\s\"']{{4}}){_VALUE})")

#: Tokens that the labelers judge: announced values, and nine or more letters and digits with a digit among them.
SUSPECT = rf"{ANNOUNCED}|(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{{9,}}+"

#: How social security, bank account and passport numbers are written.
FORMS = rf"^(?:[0-9]{{3}}[ -][0-9]{{2}}[ -][0-9]{{4}}|{_IBAN}|[A-Z]{{1,2}}[0-9]{{6,8}})$"

#: What the labelers know of a suspicious token, each 0 or 1.
FEATURES = ("mixed", "long", "named", "assigned", "quoted", "formed")


def _spans(text: Column, pattern: str, near: int = 0) -> Column:
    """Matches as an array of start (in code points), match, and `near` characters before and after."""
    empty = F.expr("CAST(array() AS array<struct<start:int,match:string,before:string,after:string>>)")
    # A lambda's variable is computed once, an expression each time that it is used.
    once = lambda value, use: F.transform(F.array(value), use)[0]
    sums = lambda lengths: F.aggregate(lengths, F.array(F.lit(0)), lambda a, x: F.concat(a, F.array(F.element_at(a, -1) + x)))

    # Appending copies, so sums run within blocks, as many as a block has matches, and over whole blocks.
    def in_blocks(p: Column) -> Column:
        lengths = F.transform(p["found"], lambda x, i: F.char_length(x) + F.char_length(F.get(p["between"], i)))
        block = F.ceil(F.sqrt(F.size(p["found"]))).cast("int")
        blocks = once(lengths, lambda x: F.transform(F.sequence(F.lit(0), F.size(x) - 1, block), lambda k: F.struct(
            k.alias("first"), sums(F.slice(x, k + 1, block)).alias("sums"))))
        return once(blocks, lambda x: F.struct(p["found"].alias("found"), p["between"].alias("between"), x.alias("blocks"), sums(
            F.transform(x, lambda b: F.element_at(b["sums"], -1))).alias("before")))

    def located(p: Column) -> Column:
        def span(b: Column, m: Column, before: Column, j: Column) -> Column:
            i = b["first"] + j
            return F.struct((F.get(p["before"], m) + before + F.char_length(F.get(p["between"], i))).alias("start"),
                            F.get(p["found"], i).alias("match"), F.right(F.get(p["between"], i), F.lit(near)).alias("before"),
                            F.left(F.get(p["between"], i + 1), F.lit(near)).alias("after"))

        return F.flatten(F.transform(p["blocks"], lambda b, m: F.transform(
            F.slice(b["sums"], F.lit(1), F.size(b["sums"]) - 1), lambda before, j: span(b, m, before, j))))

    parts = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("between"))
    return F.when(F.regexp_like(text, F.lit(pattern)), once(once(parts, in_blocks), located)).otherwise(empty)


def _luhn(digits: Column) -> Column:
    """Whether a digit string passes the check of card numbers."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0))) % 10 == 0


def _check(kind: str) -> Callable[[Column], Column]:
    """What a kind's matches must pass besides the pattern."""
    digits = lambda s: F.regexp_replace(s["match"], "[^0-9]", "")
    return {
        "email": lambda s: F.lit(True),
        "ip": lambda s: F.regexp_like(s["match"], F.lit(r"^(0*+(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])?(\.|$)){4}$")),
        "card": lambda s: F.length(digits(s)).between(16, 19) & _luhn(digits(s)),
        "phone": lambda s: F.length(digits(s)).between(8, 15),
    }[kind]


def _listed(kind: str, spans: Column) -> Column:
    """Spans as kind:start:end."""
    end = lambda s: s["start"] + F.char_length(s["match"])
    return F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind), s["start"].cast("string"), end(s).cast("string")))


def _features(span: Column) -> Column:
    word = F.lower(F.regexp_extract(span["before"], r"([A-Za-z]+)[^A-Za-z]*$", 1))
    marks = {"mixed": F.regexp_like(span["match"], F.lit("[A-Za-z]")), "long": F.length(span["match"]) >= 16, "named": word.isin(*GAZETTEER),
             "formed": F.regexp_like(span["match"], F.lit(FORMS)), "assigned": F.regexp_like(span["before"], F.lit("[=:] *[\"']?$")), "quoted": F.regexp_like(span["after"], F.lit("^[\"']"))}
    return F.concat(*(F.coalesce(marks[x], F.lit(False)).cast("int").cast("string") for x in FEATURES))


def votes(features: str) -> tuple[int, int, int]:
    """What shape, gazetteer and context say of a token with these features."""
    has = dict(zip(FEATURES, map(int, features)))
    return has["mixed"] & has["long"] | has["formed"], has["named"], has["assigned"] & (has["quoted"] | has["named"])


def label_votes(counts: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """Probability that tokens with these features are private, by expectation-maximisation.

    Each labeler has a rate of voting for private tokens and one for others; the start takes
    the majority for right, and a count of one on either side keeps rates off 0 and 1.
    """
    belief = {f: 0.9 if sum(votes(f)) >= 2 else 0.1 for f in counts}
    for _ in range(rounds):
        yes = sum(n * belief[f] for f, n in counts.items())
        no = sum(counts.values()) - yes
        rates = []
        for k in range(3):
            up = sum(n * belief[f] for f, n in counts.items() if votes(f)[k])
            down = sum(n * (1 - belief[f]) for f, n in counts.items() if votes(f)[k])
            rates.append(((up + 1) / (yes + 2), (down + 1) / (no + 2)))
        for f in counts:
            of = lambda side: prod(r[side] if v else 1 - r[side] for r, v in zip(rates, votes(f)))
            private, other = (yes + 1) * of(0), (no + 1) * of(1)
            belief[f] = private / (private + other)
    return belief


def train_span_classifier(spark: SparkSession, counts: dict[str, int]) -> tuple[float, list[float]]:
    """(intercept, weight of each feature) of the classifier fitted to the labelers' joint verdict."""
    belief = label_votes(counts)
    rows = [([float(x) for x in f], label, n * p) for f, n in counts.items() for label, p in ((1.0, belief[f]), (0.0, 1 - belief[f])) if n * p > 0]
    if not rows:
        return log(1e-9), [0.0] * len(FEATURES)
    table = spark.createDataFrame(rows, "f array<double>, label double, weight double").select(array_to_vector("f").alias("features"), "label", "weight")
    model = LogisticRegression(weightCol="weight", regParam=0.001, maxIter=100, standardization=False, family="binomial").fit(table)
    return float(model.intercept), [float(x) for x in model.coefficients]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Find e-mail and IP addresses, card and phone numbers, and secrets in every text.

    Takes doc_id and text (other columns are ignored).  Base kinds are matched from left to
    right without overlap; matches that fail their check (parts over 255, card length and
    check digit, phone length) are dropped.  Returns per row doc_id, n_email, n_ip, n_card,
    n_phone, base_sha256 (of the base spans as kind:start:end in code points, end exclusive,
    by kind and start, joined by commas) and spans, which adds the `secret` spans that the
    trained classifier accepts.  A null or empty text has none; a null id stays null.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    columns = [F.col("doc_id").cast("long").alias("doc_id")]
    for kind, pattern in PATTERNS.items():
        searched = F.when(F.contains(text, F.lit(NEEDS[kind])), text).otherwise("") if NEEDS[kind] else text
        columns.append(_listed(kind, F.filter(_spans(searched, pattern), _check(kind))).alias(kind))
    columns.append(F.transform(_spans(text, SUSPECT, near=24), lambda s: F.struct(
        _features(s).alias("features"), s["start"].alias("start"), F.char_length(s["match"]).alias("length"))).alias("suspects"))
    found = staged(docs.select(*columns), "personal-data")

    seen = found.select(F.explode("suspects.features").alias("features")).groupBy("features").count()
    intercept, weights = train_span_classifier(docs.sparkSession, {r.features: r["count"] for r in seen.collect()})
    score = lambda s: F.lit(intercept) + sum((F.substring(s["features"], k + 1, 1).cast("int") * F.lit(w) for k, w in enumerate(weights)), F.lit(0.0))
    secrets = F.transform(F.filter("suspects", lambda s: score(s) > 0), lambda s: F.concat_ws(
        ":", F.lit("secret"), s["start"].cast("string"), (s["start"] + s["length"]).cast("string")))
    base = F.concat(*PATTERNS)
    return found.select("doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in PATTERNS),
                        F.sha2(F.concat_ws(",", base), 256).alias("base_sha256"), F.concat_ws(",", base, secrets).alias("spans"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document of the `documents` table."""
    return find_personal_data(read_table(spark, root, "documents"))
