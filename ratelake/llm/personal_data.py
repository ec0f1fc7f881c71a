"""Detection and redaction of personal data (PII), implemented entirely in Spark SQL.

Rule-based detectors match email addresses, IP addresses, card numbers and international phone numbers. Their matches
seed a bootstrapping step that learns context patterns from the corpus. For example, if "call us on" often precedes
phone numbers, a local number in the same context is also labeled a phone number, though no detector matches it.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.functions.sql import literal
from ratelake.llm import spans
from ratelake.llm.bootstrapping import BootstrapConfig
from ratelake.llm.columns import (
    TEXT,
    document_key,
    let,
    unique_column_name,
    with_struct_fields,
)
from ratelake.operators.skew import skew_join
from ratelake.workspace import ScratchFolder, materialize


@dataclass(frozen=True)
class Detector:
    """A regex detector for one kind of PII.

    `clue` is a cheap prefilter regex that must match any text matched by `pattern`. `check` is a SQL predicate that
    validates each matched `value`.
    """

    kind: str
    clue: str
    pattern: str
    check: str = "true"


_DIGITS = "regexp_replace(value, '[^0-9]', '')"
_LUHN_SUM = """aggregate(
    transform(split(reverse(digits), ''), (digit, i) -> int(digit) * (1 + i % 2)),
    0, (total, term) -> total + if(term > 9, term - 9, term))"""

# Possessive quantifiers and lookbehinds don't change the matches. They keep matching time linear and stack depth
# constant on long character runs.
DETECTORS = (
    Detector(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Detector(
        "ip",
        r"[0-9]\.[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "forall(split(value, '[.]'), part -> (try_cast(part AS int) <= 255) IS TRUE)",
    ),
    Detector(
        "card",
        "[0-9]",
        r"[0-9](?:[ -]?[0-9])++",
        let(
            {"digits": _DIGITS},
            f"length(digits) IN (16, 17, 18, 19) AND {_LUHN_SUM} % 10 = 0",
        ),
    ),
    Detector(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        f"{_DIGITS} RLIKE '^[0-9]{{8,15}}$'",
    ),
)

# Candidate identifiers: groups of digits, or tokens containing a digit, an at sign or an underscore.
_PREFILTER_PATTERN = "[0-9@_]"
_TOKEN_CHAR_PATTERN = r"[\p{L}0-9._%+@-]"
_DIGIT_GROUPS_PATTERN = (
    r"[+(]{0,2}[0-9](?:[ ()./-]{0,2}+[0-9]){1,31}+(?![.%+-]?[\p{L}0-9@_])"
)
_CANDIDATE_PATTERN = rf"(?<!{_TOKEN_CHAR_PATTERN})(?:{_DIGIT_GROUPS_PATTERN}|(?=[\p{{L}}.%+-]*+{_PREFILTER_PATTERN}){_TOKEN_CHAR_PATTERN}*[\p{{L}}0-9])"
_MIN_CANDIDATE_CHARS = 6

# A common credential name and its quoted value. Requiring a long mix of letters and digits excludes ordinary words
# and placeholders.
_CREDENTIAL_NAME_PATTERN = "password|passwd|secret|token|(?:api|access)[ _-]?key"
_CREDENTIAL_VALUE_PATTERN = "(?=[a-z._+-]*+[0-9])(?=[0-9._+-]*+[a-z])[a-z0-9._+-]{16,}+"
_CREDENTIAL_ASSIGNMENT_PATTERN = f"""(?i)(?:{_CREDENTIAL_NAME_PATTERN})["']? *+[:=] *+["']({_CREDENTIAL_VALUE_PATTERN})["']"""

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Add `base_spans` and `learned_spans`: arrays of `kind`, `start` and exclusive `end`, in code points.

    Base spans are each detector's leftmost non-overlapping matches that pass its check, ordered by detector and then
    by start. Learned spans are all occurrences of the additional identifiers found by bootstrapping, ordered by start.
    `seeds` (`kind`, `value`) supplies extra known identifiers of any kind; their occurrences count as learned spans.

    Null and empty texts have no spans. Each context pattern counts a distinct identifier once, so duplicate texts add
    no evidence. Ties between kinds go to the name that sorts last. Identifiers are written to scratch storage only as
    hashes.
    """
    # Run the detectors before the join so the text column can be pruned from it unless the caller selects it.
    detected_df = with_struct_fields(
        docs.drop("learned_spans"),
        F.expr(f"named_struct('base_spans', {_base_spans_expr()})"),
    )
    return _join_learned_spans(
        detected_df, _find_learned_spans(docs, seeds, bootstrap), "learned_spans"
    )


def redact(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Replace each `find_personal_data` span in `text` with its kind, e.g. `[EMAIL]`. Null texts stay null."""
    learned_col = unique_column_name(docs, "learned")
    annotated_df = _join_learned_spans(
        docs, _find_learned_spans(docs, seeds, bootstrap), learned_col
    )
    all_spans = f"concat({_base_spans_expr()}, {learned_col})"
    return annotated_df.withColumn(
        "text",
        F.expr(let({"marked": all_spans}, spans.replace_spans("text", "marked"))),
    ).drop(learned_col)


def extract_credential_seeds(docs: DataFrame) -> DataFrame:
    """Extract the `value` of each credential assignment, such as `api_key = "..."`, as a seed of kind `secret`.

    Credentials have no fixed format to detect. Seeding them also finds occurrences outside assignments, and their
    context patterns reveal other credentials. A value needs at least 16 characters, including a letter and a digit.
    Null and empty texts produce no seeds, and seeds are not deduplicated.
    """
    values = F.regexp_extract_all("text", F.lit(_CREDENTIAL_ASSIGNMENT_PATTERN), 1)
    docs_with_quotes = docs.filter(
        F.col("text").contains('"') | F.col("text").contains("'")
    )
    return docs_with_quotes.select(
        F.lit("secret").alias("kind"), F.explode(values).alias("value")
    )


def _base_spans_expr() -> str:
    def build_detector_expr(detector: Detector) -> str:
        valid_matches = f"filter({spans.find_matches(TEXT, detector.pattern)}, hit -> {let({'value': 'hit.value'}, detector.check)})"
        labeled_spans = f"transform({valid_matches}, hit -> struct('{detector.kind}' AS kind, hit.start, hit.end))"
        return f"if(text RLIKE {literal(detector.clue)}, {labeled_spans}, array())"

    return f"CAST(if(text RLIKE '{_PREFILTER_PATTERN}', concat({', '.join(map(build_detector_expr, DETECTORS))}), array()) AS {_SPANS_SCHEMA})"


def _join_learned_spans(
    docs: DataFrame, learned_spans: DataFrame, output_col: str
) -> DataFrame:
    join_key = unique_column_name(docs, "key")
    joined_df = docs.withColumn(join_key, document_key("text")).join(
        learned_spans.toDF(join_key, output_col), join_key, "left"
    )
    return joined_df.withColumn(output_col, F.coalesce(output_col, F.array())).drop(
        join_key
    )


def _find_learned_spans(
    docs: DataFrame, seeds: DataFrame | None, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return `key` and `spans` for each distinct document that has learned spans."""
    with ScratchFolder(docs.sparkSession) as scratch:
        mentions = scratch.keep(_extract_mentions(docs))
        edges = scratch.keep(
            mentions.selectExpr("explode(patterns) AS pattern", "instance").distinct()
        )
        seed_instances = mentions.selectExpr("instance", "detected AS kind")
        if seeds is not None:
            seed_instances = seed_instances.union(
                seeds.selectExpr(_instance_key_expr("value"), "kind")
            )
        seed_instances = scratch.keep(
            seed_instances.dropna().groupBy("instance").agg(F.expr("max(kind) AS kind"))
        )

        identifiers = seed_instances.union(
            bootstrap.discover(edges, seed_instances, scratch).drop("confidence")
        )
        return materialize(
            skew_join(
                mentions.filter("detected IS NULL").drop("patterns"),
                identifiers,
                ["instance"],
                "inner",
            )
            .groupBy("key")
            .agg(F.expr("sort_array(collect_set(struct(start, end, kind))) AS found"))
            .selectExpr(
                "key",
                "transform(found, span -> struct(span.kind, span.start, span.end)) AS spans",
            )
        )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return each occurrence of a candidate identifier, with its detected kind (if any) and context patterns."""
    candidates = f"filter({spans.find_matches('text', _CANDIDATE_PATTERN)}, hit -> length(hit.value) >= {_MIN_CANDIDATE_CHARS})"
    when_clauses = (
        f"WHEN exists(regexp_extract_all(hit.value, {literal(detector.pattern)}, 0), value -> {detector.check}) "
        f"THEN '{detector.kind}'"
        for detector in DETECTORS
    )
    context_words = {
        "leading_words": r"reverse(regexp_extract_all(lower(hit.before), r'\p{L}+', 0))",
        "trailing_words": r"regexp_extract_all(lower(hit.after), r'\p{L}+', 0)",
    }
    # A context pattern is the surrounding words with `_` in place of the candidate. If any of its words is missing,
    # it evaluates to null and is dropped.
    context_patterns = """array_compact(array(
        concat(get(leading_words, 0), ' _'),
        concat(get(leading_words, 1), ' ', get(leading_words, 0), ' _'),
        concat(get(leading_words, 0), ' _ ', get(trailing_words, 0)),
        concat('_ ', get(trailing_words, 0), ' ', get(trailing_words, 1))))"""
    return (
        docs.filter(F.col("text").rlike(_PREFILTER_PATTERN))
        .select(document_key("text").alias("key"), "text")
        .selectExpr("key", f"explode({candidates}) AS hit")
        .selectExpr(
            "key",
            "hit.start",
            "hit.end",
            f"{_instance_key_expr('hit.value')} AS instance",
            f"CASE {' '.join(when_clauses)} END AS detected",
            f"{let(context_words, context_patterns)} AS patterns",
        )
    )


def _instance_key_expr(value_expr: str) -> str:
    return f"unhex(left(sha2(lower({value_expr}), 256), 32))"
