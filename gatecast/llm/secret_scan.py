"""Incrementally scan a file or document history for secrets, processing each distinct text once per rule.

Every version is content-addressed by the SHA-256 of its text. A cache records which blobs each rule
version has scanned and where it matched. It stores only positions, never the secrets themselves. All
matching uses native Spark expressions.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatecast.llm.arrays import (
    extract_spans,
    empty,
    complement_spans,
    bind_once,
    merge_spans,
    scan,
)
from gatecast.llm.rows import attach, text_or_empty, apply_preserving_schema
from gatecast.operators.joins import Lookup
from gatecast.session import new_scratch_dir
from gatecast.sources.files import Folder

_FINDINGS_TYPE = "array<struct<rule:string,start:int,end:int>>"
_CACHE_ENTRY_SCHEMA = f"blob binary, rules array<string>, findings {_FINDINGS_TYPE}"
_SECRETS_TYPE = "array<struct<kind:string,start:int,end:int>>"


@dataclass(frozen=True)
class SecretRule:
    """A Java regular expression whose leftmost, non-overlapping matches contain one kind of secret.

    The secret is capture group ``group``, which must end where the match ends (use a lookahead for any
    trailing context). Matches whose secret is shorter than ``min_length`` code points are dropped. The
    reported span covers the secret, or with ``whole_match`` the entire match, such as a name and its value.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """A hash of the rule definition, so that any change to the rule triggers a rescan of cached blobs."""
        return hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal keys.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
# Credentials identified by their published formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*-----)?",
    ),
    SecretRule(
        "service_token", "gh[opsur]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}"
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", 1),
)
RULES = BASE_RULES + FORMAT_RULES


class ScanResultCache:
    """An append-only directory of scan results. An interrupted scan leaves the cache unchanged."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    @classmethod
    def scratch(cls, spark: SparkSession) -> ScanResultCache:
        """Create an empty cache in the shared scratch directory, for a one-off scan."""
        return cls(spark, new_scratch_dir(spark, "ledger"))

    def entries(self) -> DataFrame:
        """Return one row per blob and scan, with the versions of the ``rules`` that ran and their ``findings``."""
        return self._spark.read.schema(_CACHE_ENTRY_SCHEMA).parquet(*self._scans())

    def scan(
        self, history: DataFrame, rules: Sequence[SecretRule] = RULES
    ) -> DataFrame:
        """Scan any uncached content and add a ``secrets`` column to every row of ``history``.

        Only ``text`` is read, so rows may be keyed by path and revision, by id or not at all, and
        duplicate rows get the same result. Each secret has ``kind``, ``start`` and ``end`` (zero-based
        code point offsets, end exclusive). Secrets are sorted by start, then by rule order. Matches of
        different rules may overlap. A null or empty text has no secrets.
        """
        self._record(history, rules)
        rule_versions = F.array(*[F.lit(rule.version) for rule in rules]).cast(
            "array<string>"
        )
        kinds = F.array(*[F.lit(rule.kind) for rule in rules]).cast("array<string>")
        findings = self.entries().select("blob", F.inline("findings"))
        active_findings = findings.withColumn(
            "rank", F.array_position(rule_versions, F.col("rule")) - 1
        ).where("rank >= 0")

        def to_secret(finding: Column) -> Column:
            return F.struct(kinds[finding["rank"]], finding["start"], finding["end"])

        sorted_findings = F.sort_array(F.collect_set(F.struct("start", "rank", "end")))
        secrets_by_blob = active_findings.groupBy("blob").agg(
            F.transform(sorted_findings, to_secret).cast(_SECRETS_TYPE).alias("secrets")
        )
        return attach(
            history,
            _content_hash(),
            Lookup.of(secrets_by_blob),
            lambda blob: {"secrets": F.coalesce(blob["secrets"], empty(_SECRETS_TYPE))},
        )

    def _scans(self) -> list[str]:
        return [
            self._folder / marker.removesuffix(".json")
            for marker in self._folder.glob("scan-*.json")
        ]

    def _record(self, history: DataFrame, rules: Sequence[SecretRule]) -> None:
        rule_versions = F.array(*[F.lit(rule.version) for rule in rules]).cast(
            "array<string>"
        )
        contents = history.select(
            _content_hash().alias("blob"), text_or_empty().alias("text")
        )
        if self._scans():
            scanned = (
                self.entries()
                .groupBy("blob")
                .agg(F.flatten(F.collect_list("rules")).alias("seen"))
            )
            missing_rules = F.array_except(
                rule_versions, F.coalesce("seen", empty("array<string>"))
            )
            blobs = contents.select("blob").distinct().join(scanned, "blob", "left")
            pending = Lookup.of(
                blobs.select("blob", missing_rules.alias("rules")).where(
                    F.size("rules") > 0
                )
            )
            if not pending.n_rows:
                return
            unscanned = pending.attach(
                contents, ["blob"], "inner", salt_by=()
            ).dropDuplicates(["blob"])
        else:
            unscanned = contents.dropDuplicates(["blob"]).withColumn(
                "rules", rule_versions
            )

        findings = F.concat(
            empty(_FINDINGS_TYPE), *[_findings(F.col("text"), rule) for rule in rules]
        )
        scan_name = f"scan-{uuid.uuid4().hex}"
        unscanned.select("blob", "rules", findings.alias("findings")).write.parquet(
            self._folder / scan_name
        )
        self._folder.create_json(
            f"{scan_name}.json", {rule.version: astuple(rule) for rule in rules}
        )


def redact_secrets(
    docs: DataFrame,
    cache: ScanResultCache,
    rules: Sequence[SecretRule] = RULES,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Return all rows with each secret replaced by ``mask``. Overlapping secrets share a single mask.

    Texts without secrets, including nulls, are unchanged. ``n_chars``, if present, is updated to match.
    """

    def mask_spans(spans: Column) -> Column:
        return F.array_join(
            extract_spans(
                text_or_empty(), complement_spans(spans, F.length(text_or_empty()))
            ),
            mask,
        )

    redacted_text = F.when(
        F.size("secrets") > 0, bind_once(merge_spans(F.col("secrets")), mask_spans)
    ).otherwise(F.col("text"))
    return apply_preserving_schema(
        docs, lambda df: cache.scan(df, rules).withColumn("text", redacted_text), True
    )


def _content_hash() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))


def _findings(text: Column, rule: SecretRule) -> Column:
    """Return the rule's match spans if it is pending for this blob. A text with no match costs one regex pass.

    Spark does not expose match offsets, so they are derived from the cumulative lengths of gaps and matches.
    """
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, 0)
    gaps = F.split(text, rule.pattern)
    segment_lengths = F.array_compact(
        F.zip_with(gaps, matches, lambda gap, match: F.length(gap) + F.length(match))
    )

    def span_length(match: Column, secret: Column) -> Column:
        return F.when(F.length(secret) >= rule.min_length, F.length(match))

    def build_finding(end: Column, length: Column) -> Column:
        return F.struct(
            F.lit(rule.version).alias("rule"),
            (end - length).alias("start"),
            end.alias("end"),
        )

    secrets = F.regexp_extract_all(text, pattern, rule.group)
    if rule.whole_match and rule.group:
        lengths = F.zip_with(matches, secrets, span_length)
    else:
        lengths = F.transform(secrets, lambda secret: span_length(secret, secret))
    ends = scan(segment_lengths, F.lit(0), lambda acc, x: acc + x)
    valid_findings = F.filter(
        F.zip_with(ends, lengths, build_finding),
        lambda finding: finding["start"].isNotNull(),
    )
    is_pending = F.array_contains("rules", rule.version)
    return F.when(is_pending & text.rlike(rule.pattern), valid_findings).otherwise(
        empty(_FINDINGS_TYPE)
    )
