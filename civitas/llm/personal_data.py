"""Personal data in texts: exact patterns, and further spans by weak supervision.

Four kinds are defined by their pattern and a check (``BASE``) and always count. Looser candidates,
such as phone numbers without a country code, are judged by four labelers: the exact form (for account
numbers the check digits), a gazetteer (mail providers, area codes, account lengths by country), words
that announce such data, and whether the text around is prose or code. Nobody has labelled these
candidates, so expectation-maximisation estimates from the labelers' agreement how reliable each is.
The estimated labels then train a logistic span classifier that also sees the words before a span and
its shape, so it can judge spans on which the labelers are divided. Only counts of vote patterns, a few
dozen rows, and the classifier's weights leave the executors for that."""

from __future__ import annotations

from math import exp, log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.corpus import documents, one_per_id, stored, texts
from civitas.llm.spans import find_spans

#: Possessive quantifiers and look-behinds only save steps: they match what the plain patterns do.
BASE = {
    "email": ("@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": (r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": ("[0-9][ -]?[0-9]", r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": (r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]"),
}
LOOSE = {
    "loose_email": (r"[(\[][aA][tT][)\]]", r"[A-Za-z0-9._%+-]++ ?[(\[][aA][tT][)\]] ?[A-Za-z0-9-]++(?: ?(?:\.|[(\[][dD][oO][tT][)\]]) ?[A-Za-z0-9-]++)++"),
    "loose_phone": ("[0-9]{3}[ .-][0-9]{4}", r"(?<![0-9A-Za-z+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9A-Za-z])"),
    "iban": ("[A-Z]{2}[0-9]{2}", r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])"),
}
#: The exact form of a loose candidate.
FORMS = {"loose_email": r"(?i)[a-z]{2,}$", "loose_phone": r"^(\([2-9][0-9]{2}\) |[2-9][0-9]{2}[ .-])[2-9][0-9]{2}[.-][0-9]{4}$"}
#: Providers of personal mail addresses.
MAIL_PROVIDERS = ("aol", "comcast", "fastmail", "gmail", "gmx", "googlemail", "hotmail", "icloud", "live", "mail", "msn", "orange",
                  "outlook", "proton", "protonmail", "qq", "verizon", "web", "yahoo", "yandex", "zoho")
#: Telephone area codes of large North American cities.
AREA_CODES = (202, 206, 210, 212, 213, 214, 215, 216, 301, 302, 303, 305, 310, 312, 313, 314, 317, 323, 347, 404, 408, 410, 412, 415,
              416, 480, 502, 503, 504, 508, 510, 512, 514, 515, 516, 518, 602, 604, 612, 613, 614, 615, 617, 619, 646, 650, 702, 703,
              704, 713, 714, 716, 718, 719, 720, 757, 760, 801, 808, 813, 816, 818, 832, 847, 858, 901, 904, 907, 914, 916, 917, 919,
              925, 949, 954, 972, 973)
#: Length of international bank account numbers by country.
IBAN_LENGTHS = {"AD": 24, "AE": 23, "AL": 28, "AT": 20, "BE": 16, "BG": 22, "CH": 21, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "EE": 20,
                "ES": 24, "FI": 18, "FR": 27, "GB": 22, "GR": 27, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IS": 26, "IT": 27, "LI": 21,
                "LT": 20, "LU": 20, "LV": 21, "MC": 27, "MT": 31, "NL": 18, "NO": 15, "PL": 28, "PT": 25, "RO": 24, "SA": 24, "SE": 24,
                "SI": 19, "SK": 24, "SM": 27, "TR": 26}
LABELERS = ["form", "listed", "announced", "in_prose"]
#: The classifier is fitted on at most so many candidates, taken by a hash.
MOST_TRAINED = 50_000
ANNOUNCED = r"(?i)\b(mail|e-mail|contact|write|phone|tel|telephone|mobile|cell|call|fax|account|iban|bank|konto|cuenta|compte)\b"
CODE = r"[=:/\\\"'#_]\s*$"


def luhn(digits: Column) -> Column:
    """Whether a string of at most 19 digits passes the Luhn check."""
    padded = F.lpad(digits, 20, "0")
    total = F.lit(0)
    for n in range(1, 21):
        digit = F.substring(padded, n, 1).cast("int")
        total = total + (digit if n % 2 == 0 else F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2))
    return total % 10 == 0


def passes() -> Column:
    """The check that a match of a base pattern must pass."""
    digits = F.regexp_replace("found", "[^0-9]", "")
    part = "0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
    return (F.when(F.col("kind") == "email", F.lit(True))
            .when(F.col("kind") == "ip", F.col("found").rlike(rf"^{part}\.{part}\.{part}\.{part}$"))
            .when(F.col("kind") == "card", F.when(F.length(digits).between(14, 19), luhn(digits)).otherwise(False))
            .otherwise(F.length(digits).between(10, 15)))


def iban_checks(found: Column) -> Column:
    """Whether the check digits of an international account number are right: with the first four characters
    moved to the end and letters read as 10 to 35, the remainder by 97 is one."""
    plain = F.replace(found, F.lit(" "), F.lit(""))
    moved = F.split(F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4)), "")
    return F.aggregate(moved, F.lit(0), lambda rest, c: F.when(c == "", rest).when(c.between("0", "9"), (rest * 10 + F.ascii(c) - 48) % 97)
                       .otherwise((rest * 100 + F.ascii(c) - 55) % 97)) == 1


def votes() -> list[Column]:
    """What each labeler says of a loose candidate: 1 personal data, 0 not."""
    kind, found = F.col("kind"), F.col("found")
    form = F.when(kind == "iban", iban_checks(found))
    for name, pattern in FORMS.items():
        form = form.when(kind == name, found.rlike(pattern))
    lengths = F.create_map(*[F.lit(v) for pair in IBAN_LENGTHS.items() for v in pair])
    listed = (F.when(kind == "iban", F.coalesce(lengths[F.substring(found, 1, 2)] == F.length(F.replace(found, F.lit(" "), F.lit(""))), F.lit(False)))
              .when(kind == "loose_email", found.rlike(rf"(?i)[)\]] ?({'|'.join(MAIL_PROVIDERS)})\b"))
              .otherwise(F.regexp_extract(found, "[0-9]{3}", 0).cast("int").isin(*AREA_CODES)))
    said = [form, listed, F.col("before").rlike(ANNOUNCED), ~F.col("before").rlike(CODE)]
    return [vote.cast("int").alias(name) for name, vote in zip(LABELERS, said)]


def evidence() -> Column:
    """What the classifier sees of a candidate: its kind, votes, shape, and the three words before it."""
    words = F.slice(F.reverse(F.filter(F.split(F.lower("before"), r"[\s,;.!?]+"), lambda w: w != "")), 1, 3)
    shape = F.regexp_replace(F.regexp_replace("found", "[0-9]+", "9"), "[A-Za-z]+", "a")
    return F.concat(F.array(F.concat(F.lit("kind "), "kind"), F.concat(F.lit("shape "), shape)),
                    F.array_compact(F.array(*[F.when(F.col(n) == 1, F.lit(f"vote {n}")) for n in LABELERS])),
                    F.transform(words, lambda w: F.concat(F.lit("word "), w)))


def reliabilities(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> list[float]:
    """Probability that each vote pattern means personal data, by expectation-maximisation.

    ``patterns`` holds distinct votes with their counts. Labelers are taken as independent given the
    truth; they start as right four times in five, and half a count is added to each estimate."""
    labelers = len(patterns[0][0]) if patterns else 0
    share, right = 0.5, [(0.8, 0.2)] * labelers  # says 1 of personal data, of anything else
    belief: list[float] = []
    for _ in range(rounds):
        belief = []
        for said, _n in patterns:
            odds = log(share / (1 - share)) + sum(log(a / b) if v else log((1 - a) / (1 - b)) for v, (a, b) in zip(said, right))
            belief.append(1 / (1 + exp(-odds)))
        yes = sum(p * n for p, (_, n) in zip(belief, patterns))
        no = sum(n for _, n in patterns) - yes
        share = (yes + 0.5) / (yes + no + 1)
        right = [((sum(p * n for p, (s, n) in zip(belief, patterns) if s[k]) + 0.8) / (yes + 1),
                  (sum((1 - p) * n for p, (s, n) in zip(belief, patterns) if s[k]) + 0.2) / (no + 1)) for k in range(labelers)]
    return belief


def further_spans(docs: DataFrame, base: DataFrame) -> DataFrame:
    """Loose candidates outside ``base`` spans that the trained classifier takes for personal data."""
    found = find_spans(docs, LOOSE)
    taken = base.select(F.col("doc_id").alias("taken_doc"), F.col("start").alias("taken_start"), F.col("end").alias("taken_end"))
    apart = found.join(taken, (F.col("doc_id") == F.col("taken_doc")) & (F.col("start") < F.col("taken_end"))
                       & (F.col("end") > F.col("taken_start")), "left_anti")
    voted = stored(apart.select("*", *votes()).select("doc_id", "kind", "start", "end", *LABELERS, evidence().alias("evidence")), "candidates")
    counted = sorted((tuple(r[:-1]), r[-1]) for r in voted.groupBy("kind", *LABELERS).count().collect())  # 16 rows a kind at most
    spans = voted.select("doc_id", F.regexp_replace("kind", "loose_", "").alias("kind"), "start", "end")
    if not counted:
        return spans
    beliefs = []
    for kind in LOOSE:
        own = [(said, n) for said, n in counted if said[0] == kind]
        beliefs += [(*said, p) for (said, _), p in zip(own, reliabilities([(said[1:], n) for said, n in own]))]
    belief = docs.sparkSession.createDataFrame(beliefs, f"kind string, {', '.join(f'{n} int' for n in LABELERS)}, belief double")
    features = HashingTF(inputCol="evidence", outputCol="features", numFeatures=1 << 12, binary=True)
    chosen = voted.orderBy(F.xxhash64("doc_id", "start"), "doc_id", "start").limit(MOST_TRAINED).join(F.broadcast(belief), ["kind", *LABELERS])
    # every candidate counts as personal data and as harmless, each as far as it is believed to be
    sides = F.inline(F.array(F.struct(F.lit(1.0).alias("label"), F.col("belief").alias("weight")), F.struct(F.lit(0.0).alias("label"), (1 - F.col("belief")).alias("weight"))))
    model = LogisticRegression(weightCol="weight", regParam=0.001, maxIter=50).fit(stored(features.transform(chosen).select("features", sides), "labelled"))
    judged = model.transform(features.transform(voted)).where(vector_to_array("probability")[1] > 0.5)
    return judged.select("doc_id", F.regexp_replace("kind", "loose_", "").alias("kind"), "start", "end")


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per span: doc_id, kind, start, end (exclusive, in characters) and ``base``.

    ``base`` marks spans of the exact patterns; e-mail addresses, IP addresses with parts up to 255,
    card numbers of 14 to 19 digits that pass the Luhn check and international phone numbers of 10 to
    15 digits. Null and empty texts have none; of rows with one id the one whose text sorts last
    counts."""
    docs = texts(one_per_id(docs))
    base = stored(find_spans(docs, BASE).where(passes()).select("doc_id", "kind", "start", "end"), "spans")
    return base.withColumn("base", F.lit(True)).union(further_spans(docs, base).withColumn("base", F.lit(False)))


def listed(spans: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(spans), lambda s: s["span"]), ",")


def personal_data_job(spark: SparkSession, base: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs, kinds = documents(spark, base), list(BASE)
    spans = personal_data(docs)
    rank = F.coalesce(F.array_position(F.array(*map(F.lit, kinds)), F.col("kind")), F.lit(0)).cast("int")
    span = F.struct("start", F.when(rank == 0, 9).otherwise(rank).alias("rank"), F.concat_ws(":", "kind", "start", "end").alias("span"))
    by_doc = spans.groupBy("doc_id").agg(
        *[F.count(F.when(F.col("base") & (F.col("kind") == k), 1)).alias(f"n_{k}") for k in kinds],
        listed(F.collect_list(F.when(F.col("base"), span))).alias("base_spans"), listed(F.collect_list(span)).alias("spans"))
    out = texts(docs).select("doc_id").distinct().join(by_doc, "doc_id", "left")
    return out.select("doc_id", *[F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in kinds],
                      F.sha2(F.coalesce("base_spans", F.lit("")).cast("binary"), 256).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans"))
