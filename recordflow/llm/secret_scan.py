"""Credentials in documents, with a random forest that removes false alarms.

Candidates are long runs of characters that contain a digit, and whatever follows
a word such as "password".  Most are order numbers, checksums, addresses or plain words.  A forest trained from labelled findings weighs a
candidate's length, its changes between kinds of characters, how much of it
dictionary words cover, whether it is part of a path, and the words around it.

The trained trees become one SQL expression, so that documents are scanned in a
single pass without a shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.words import read_corpus_table

_CREDENTIAL_WORD = r"(?i:secret|token|passw|pwd|api.?key|access.?key|private.?key|auth(?!ors?\b|ored)|credential|bearer)"
_PART = "A-Za-z0-9_+/.-"
#: 16 characters and more with a digit; "=" stands only at the end, as padding.
_LONG = rf"(?<![{_PART}])(?=[A-Za-z_+/.-]*[0-9])[{_PART}]{{15,}}(?:={{1,2}}(?![{_PART}])|[A-Za-z0-9])"
#: The rest of a credential's name and what stands between it and the value.
_NAMED = _CREDENTIAL_WORD + r"""[\w-]{0,20}[\s"':=>]{1,6}"""
#: Six characters and more after a credential's name: up to the closing quote, or to a space, tag or next setting.
_ASSIGNED = (
    rf"""(?<=[\s"':=>])(?=[^\s"':=>])(?<={_NAMED})(?:(?<=")[^"\r\n]{{6,}}(?=")|(?<=')[^'\r\n]{{6,}}(?=')"""
    r"""|(?:(?!</|[,;&][\w.-]+[=:])[^\s"']){6,}(?<![.,;:)\]}]))"""
)
#: A value, up to 40 characters before it, and up to 12 after it.
_FINDING = rf"(?s)(?=({_ASSIGNED}|{_LONG}))(?<=(^.{{0,40}}|.{{40}}))\1(?=(.{{0,12}}))"
#: What belongs to an earlier value or line.
_EARLIER = r"(?s)^.*([,;{}]|\n(?=.*\w))"

_CHECKSUM_WORD = r"(?i)(sha\d*|md5|commit|checksum|digest|hash|uuid|version|revision|example|placeholder)"
_KNOWN_FORMAT = r"^(AKIA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36,}|xox[abp]-.+|eyJ[^.]+\.eyJ[^.]+\..+|sk_live_.+)$"

FEATURES = (
    "length", "changes", "letter_to_digit", "variety", "dictionary", "in_path", "separators",
    "credential_word", "checksum_word", "assigned", "quoted",
)
REDACTED = "<secret>"


def find_candidates(text: Column) -> Column:
    """Array of ``(before, value, after)`` for the candidates of a text."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    # the search with surroundings is slow, so texts without a value skip it
    words = ("secret", "token", "passw", "pwd", "key", "auth", "credential", "bearer")
    named = reduce(Column.__or__, [F.lower(text).contains(word) for word in words])
    likely = text.rlike(_LONG) | (named & text.rlike(_NAMED + r"[^\s\"':=>]"))
    part = lambda group: F.when(likely, F.regexp_extract_all(text, F.lit(_FINDING), F.lit(group)))
    found = F.arrays_zip(part(2).alias("before"), part(1).alias("value"), part(3).alias("after"))
    return F.transform(
        F.coalesce(found, F.array().cast("array<struct<before:string,value:string,after:string>>")),
        lambda match: F.struct(
            F.regexp_replace(match["before"], _EARLIER, "").alias("before"), match["value"].alias("value"), match["after"].alias("after")
        ),
    )


def with_features(findings: Column, dictionary: tuple[str, ...]) -> Column:
    """The findings of an array with the features of each."""
    cover = "|".join(sorted(dictionary, key=len, reverse=True)) or r"\b\B"

    def measure(found: Column) -> Column:
        before, value, after = found["before"], found["value"], found["after"]
        length = F.length(value).cast("double")
        share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / length
        flag = lambda condition: condition.cast("double")
        features = {
            "length": length,
            "changes": share("(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]|(?<=[0-9])[^0-9]"),
            "letter_to_digit": share("(?<=[A-Za-z])[0-9]"),
            "variety": F.size(F.array_distinct(F.split(value, ""))) / length,
            "dictionary": 1 - F.length(F.regexp_replace(F.lower(value), cover, "")) / length,
            "in_path": flag(before.rlike(r"[/\\@]$") | (before.rlike(":$") & ~before.rlike(_CREDENTIAL_WORD)) | after.rlike(r"^[/\\@]")),
            "separators": share("[/.]"),
            "credential_word": flag(before.rlike(_CREDENTIAL_WORD)),
            "checksum_word": flag(before.rlike(_CHECKSUM_WORD)),
            "assigned": flag(before.rlike("[=:>]\\s*[\"']?$")),
            "quoted": flag(before.rlike("[\"']$") & after.rlike("^[\"']")),
        }
        return F.struct(before.alias("before"), value.alias("value"), *[features[name].alias(name) for name in FEATURES])

    return F.transform(findings, measure)


def rule_label(found: Column) -> Column:
    """1 for a finding that a plain rule tells to be a secret, 0 for a harmless one, else NULL.

    Known credential formats, and mixed or quoted values assigned to a credential's
    name, are secrets.  Numbers, parts of paths and addresses, values named as
    checksums, and plain words that only follow such a name are none.
    """
    value = found["value"]
    mixed = value.rlike("[A-Za-z]") & ((found["letter_to_digit"] > 0) | value.rlike(r"[^\w+/=.\s-]") | (found["quoted"] > 0))
    secret = value.rlike(_KNOWN_FORMAT) | (mixed & (found["dictionary"] < 0.5) & (found["credential_word"] * found["assigned"] > 0))
    harmless = value.rlike("^[0-9.-]+$") | (found["in_path"] > 0) | (found["checksum_word"] > 0)
    harmless = harmless | (value.rlike(r"^\p{L}+\W*$") & (found["assigned"] == 0))
    return F.when(secret, 1).when(harmless, 0)


def frequent_words(docs: DataFrame, *, text_col: str = "text", size: int = 300) -> tuple[str, ...]:
    """The ``size`` most frequent words of four letters and more that occur more than once."""
    words = docs.select(F.explode(F.regexp_extract_all(F.lower(text_col), F.lit("[a-z]{4,}"), F.lit(0))).alias("word"))
    return tuple(row["word"] for row in words.groupBy("word").count().where("count > 1").orderBy(F.desc("count"), "word").limit(size).collect())


def _tree(node, features: Column) -> Column:
    """A decision tree's share of secrets as a column."""
    if node.numDescendants() == 0:
        harmless, secret = node.impurityStats().stats()
        return F.lit(secret / (harmless + secret))
    split = node.split()
    left, right = _tree(node.leftChild(), features), _tree(node.rightChild(), features)
    return F.when(features[FEATURES[split.featureIndex()]] <= split.threshold(), left).otherwise(right)


class SecretForest:
    """Probability that a finding is a secret, as an expression over its features; without trees, the rule decides or none is."""

    def __init__(self, trees: list, by_rule: bool = False):
        self._trees, self._by_rule = trees, by_rule

    def probability(self, features: Column) -> Column:
        if not self._trees:
            return F.coalesce(rule_label(features), F.lit(0)).cast("double") if self._by_rule else F.lit(0.0)
        return reduce(Column.__add__, [_tree(tree, features) for tree in self._trees]) / len(self._trees)


def train_forest(labelled: DataFrame, *, trees: int = 15, depth: int = 4, max_findings: int = 50_000) -> SecretForest:
    """Forest from findings with features and ``is_secret``.

    About ``max_findings`` of them are used, chosen by a hash of the value, and both
    labels weigh the same, however rare secrets are.  Findings of one label teach
    nothing, so the rule decides then; without any, none is a secret.
    """
    counts = {row["is_secret"]: row["count"] for row in labelled.groupBy("is_secret").count().collect()}
    if len(counts) < 2:
        return SecretForest([], by_rule=bool(counts))
    lot = F.pmod(F.xxhash64(F.lit("forest"), "value"), F.lit(1_000_000)) / 1_000_000
    used = {label: min(count, max_findings / 2) for label, count in counts.items()}
    of_label = lambda numbers: F.when(F.col("is_secret") == 1, float(numbers[1])).otherwise(float(numbers[0]))
    drawn = labelled.where(lot < of_label({label: used[label] / counts[label] for label in used}))
    drawn = drawn.withColumn("weight", of_label({label: max(used.values()) / used[label] for label in used}))
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(drawn)
    forest = RandomForestClassifier(
        labelCol="is_secret", weightCol="weight", numTrees=trees, maxDepth=depth, seed=7, featureSubsetStrategy="sqrt"
    ).fit(rows.select("features", "is_secret", "weight"))
    return SecretForest([tree._java_obj.rootNode() for tree in forest.trees])


def train_on_corpus(docs: DataFrame, *, text_col: str = "text") -> tuple[SecretForest, tuple[str, ...]]:
    """Forest and dictionary from the words and the rule-labelled findings of all documents."""
    dictionary = frequent_words(docs, text_col=text_col)
    found = docs.select(F.explode(find_candidates(F.col(text_col))).alias("found"))
    found = found.select(F.explode(with_features(F.array("found"), dictionary)).alias("found"))
    labelled = found.select("found.value", *[f"found.{name}" for name in FEATURES], rule_label(F.col("found")).alias("is_secret"))
    labelled = labelled.where("is_secret is not null").persist()
    forest = train_forest(labelled)
    labelled.unpersist()
    return forest, dictionary


def _judged(text: Column, forest: SecretForest, dictionary: tuple[str, ...]) -> Column:
    return F.transform(
        with_features(find_candidates(text), dictionary),
        lambda found: F.struct(found["value"].alias("value"), forest.probability(found).alias("probability")),
    )


def scan_secrets(docs: DataFrame, forest: SecretForest, dictionary: tuple[str, ...], *,
                 id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """``(id_col, shown, length, value_sha256, probability, is_secret)``, one row for each candidate.

    At most a quarter of a value is shown, and no more than four characters.  Texts that are NULL or empty
    have no candidates; repeated rows and values are all reported.
    """
    return docs.select(F.col(id_col), F.explode(_judged(F.col(text_col), forest, dictionary)).alias("found")).select(
        id_col, F.concat(F.left("found.value", F.least(F.lit(4), F.floor(F.length("found.value") / 4).cast("int"))), F.lit("...")).alias("shown"),
        F.length("found.value").alias("length"), F.sha2("found.value", 256).alias("value_sha256"),
        "found.probability", (F.col("found.probability") >= threshold).alias("is_secret"),
    )


def redact_secrets(docs: DataFrame, forest: SecretForest, dictionary: tuple[str, ...], *,
                   text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """``docs`` with every confirmed secret replaced in its text; no row is dropped and NULL stays NULL."""
    secrets = F.filter(_judged(F.col(text_col), forest, dictionary), lambda found: found["probability"] >= threshold)
    longest_first = F.array_sort(
        F.array_distinct(F.transform(secrets, lambda found: found["value"])), lambda a, b: F.length(b) - F.length(a)
    )
    return docs.withColumn(
        text_col, F.aggregate(longest_first, F.col(text_col), lambda text, value: F.replace(text, value, F.lit(REDACTED)))
    )


def secret_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate for a credential in the documents, with its probability."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return scan_secrets(docs, *train_on_corpus(docs))
