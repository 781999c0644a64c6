"""Incrementally scan all file versions for credentials, once per distinct content and rule.

A blob is a text identified by its SHA-256. The ledger records which rule versions have scanned each
blob, along with their findings. A run only scans the (blob, rule) pairs missing from the ledger:
new blobs with all rules, and existing blobs with new or changed rules. Findings are then joined
back to every row with the same content, whether it is a path, a commit or a copy.

Only built-in DataFrame functions are used. The ledger stores offsets, never the secrets themselves.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    decode,
    element_at,
    encode,
    explode,
    flatten,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructType

from martmill.llm.frames import materialize_to_scratch, text_or_empty
from martmill.llm.spans import merge_spans
from martmill.operators.joins import Lookup, broadcast_if_small, look_up
from martmill.operators.naming import unique_column_name
from martmill.operators.scratch import materialize_if_needed
from martmill.schemas import create_empty_df
from martmill.sources import filesystem
from martmill.sources.folder import Folder


@dataclass(frozen=True)
class SecretRule:
    """A detection rule defined by a Java regex, which must never match the empty string.

    Each leftmost non-overlapping match is a finding if capture group `group` has at least
    `min_length` characters. A finding spans the whole match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# The base rules plus the published formats of other common credentials.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[^-]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"sk_live_[A-Za-z0-9]{16,}"),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_login", r"://[^\s:/@]{1,64}+:[^\s/@]{3,128}+@"),
)

_SCANNED_SCHEMA = "blob binary, versions array<string>"
_FINDINGS_SCHEMA = "blob binary, version string, start long, end long"


class ScanLedger:
    """Scan history and findings in two append-only tables. Not safe for concurrent writers."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def scanned(self) -> DataFrame:
        """Return one `blob, versions` row per scan of a blob, listing the rule versions applied."""
        return self._read("scanned", _SCANNED_SCHEMA)

    def findings(self) -> DataFrame:
        """Return `blob, version, start, end` rows. Retrying a failed scan may leave duplicates."""
        return self._read("findings", _FINDINGS_SCHEMA)

    def update(self, docs: DataFrame, rules: Sequence[SecretRule]) -> None:
        """Scan and record the (blob, rule) pairs that are not yet in the ledger."""
        blobs = docs.select(
            _content_hash().alias("blob"),
            xxhash64("doc_id").alias("holder"),
            text_or_empty().alias("text"),
        )
        scan_history = (
            self.scanned().groupBy("blob").agg(collect_list("versions").alias("seen"))
        )
        rule_versions = lit([rule.version for rule in rules]).cast("array<string>")
        missing_versions = array_except(
            rule_versions, coalesce(flatten("seen"), array())
        )
        pending = materialize_to_scratch(
            blobs.groupBy("blob")
            .agg(F.min("holder").alias("holder"))
            .join(scan_history, "blob", "left")
            .select("blob", "holder", missing_versions.alias("versions"))
            .filter(size("versions") > 0)
        )
        # Adding `holder` to the join key avoids skew from duplicate blobs and matches only one copy.
        texts = blobs.join(broadcast_if_small(pending), ["blob", "holder"])
        # Write findings first so that a failure cannot mark a pair as scanned without its findings.
        self.folder.append(
            "findings", materialize_to_scratch(_find_secrets(texts, rules))
        )
        self.folder.append("scanned", pending.drop("holder"))

    def _read(self, table_name: str, schema_ddl: str) -> DataFrame:
        schema = StructType.fromDDL(schema_ddl)
        if filesystem.exists(self.folder.spark, self.folder.path(table_name)):
            return self.folder.read(table_name, schema)
        return create_empty_df(self.folder.spark, schema)


def scan_secrets(
    docs: DataFrame,
    ledger: ScanLedger | None = None,
    rules: Sequence[SecretRule] = RULES,
) -> DataFrame:
    """Add a `secrets` array of `(kind, start, end)` findings, with offsets in code points.

    Findings are sorted by start, then by rule order, and may overlap. Reuse a ledger across runs to
    scan incrementally. If none is given, a new one is created in the shared scratch folder.

    Requires `doc_id` and `text` columns and returns one row per input row. Ids may be null or
    duplicated, e.g. across versions of the same file. Null or empty text has no findings. An
    existing `secrets` column is overwritten.
    """
    if not rules:
        raise ValueError("Give at least one rule")
    docs = materialize_if_needed(docs)
    ledger = ledger or ScanLedger(Folder(docs.sparkSession))
    ledger.update(docs, rules)

    blob_col = unique_column_name(docs, "blob")
    rule_position = array_position(
        lit([rule.version for rule in rules]), col("version")
    )
    kinds = lit([rule.kind for rule in rules])
    secrets = transform(
        sort_array(collect_set(struct("start", "rule", "end"))),
        lambda finding: struct(
            element_at(kinds, finding.rule).alias("kind"),
            finding.start.alias("start"),
            finding.end.alias("end"),
        ),
    )
    secrets_by_blob = materialize_to_scratch(
        ledger.findings()
        .withColumn("rule", rule_position.cast("int"))
        .filter(col("rule") > 0)
        .groupBy(col("blob").alias(blob_col))
        .agg(secrets.alias("secrets"))
    )
    hashed_docs = docs.drop("secrets").withColumn(blob_col, _content_hash())
    return (
        look_up(
            hashed_docs,
            Lookup(secrets_by_blob, [blob_col]),
            how="left",
            spread_by=["doc_id"],
        )
        .withColumn("secrets", coalesce("secrets", array()))
        .drop(blob_col)
    )


def redact_text(marker: str = "[SECRET]") -> Column:
    """Return a scanned document's text with each merged secret span replaced by `marker`.

    Text without findings, including null, is returned unchanged.
    """
    secret_spans = merge_spans(col("secrets"))
    starts = concat(array(lit(0)), secret_spans["end"])
    ends = concat(secret_spans["start"], array(length("text")))

    def extract_clean_parts(utf32_text: Column) -> Column:
        # The decoder strips one leading byte order mark, so prepend one to preserve the content.
        bom = lit("\ufeff".encode("utf-32-be"))
        chunks = zip_with(
            starts,
            ends,
            lambda start, end: substring(utf32_text, 4 * start + 1, 4 * (end - start)),
        )
        return transform(chunks, lambda chunk: decode(concat(bom, chunk), "UTF-32"))

    # UTF-32 is fixed-width, so each substring is located without rescanning the text from the start.
    clean_parts = transform(array(encode("text", "UTF-32")), extract_clean_parts)[0]
    return when(size("secrets") > 0, array_join(clean_parts, marker)).otherwise(
        col("text")
    )


def _content_hash() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _find_secrets(texts: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return the findings for each `blob, text` row, applying only the rules in its `versions`.

    Spark returns regex matches and the gaps between them, but not their offsets, so the offsets
    are computed as a running sum of the lengths.
    """

    def apply_rule(rule: SecretRule) -> Column:
        def get_group_lengths(group: int) -> Column:
            return transform(
                regexp_extract_all("text", lit(rule.pattern), group), length
            )

        match_lengths = arrays_zip(
            transform(split("text", rule.pattern), length),
            get_group_lengths(0),
            get_group_lengths(rule.group),
        ).cast("array<struct<gap: int, whole: int, tested: int>>")
        return when(
            array_contains("versions", rule.version) & col("text").rlike(rule.pattern),
            struct(
                lit(rule.version).alias("version"),
                lit(rule.min_length).alias("min_length"),
                match_lengths.alias("matches"),
            ),
        )

    cumulative_window = Window.partitionBy("blob", "version").orderBy("number")
    return (
        texts.select("blob", explode(array(*map(apply_rule, rules))).alias("scan"))
        .filter(col("scan").isNotNull())
        .select("blob", "scan.*")
        .distinct()
        .select(
            "blob",
            "version",
            "min_length",
            posexplode("matches").alias("number", "match"),
        )
        .withColumn(
            "end", F.sum(col("match.gap") + col("match.whole")).over(cumulative_window)
        )
        .filter(col("match.tested") >= col("min_length"))
        .select(
            "blob", "version", (col("end") - col("match.whole")).alias("start"), "end"
        )
    )
