"""Pattern-based entity bootstrapping from a seed set, as in Snowball (Agichtein and Gravano, 2000).

Patterns and instances form a bipartite graph. Confidence propagates from known instances to their patterns, and from
high-confidence patterns to their other instances. Both steps are joins and sums, so a pattern with a huge number of
instances is partially aggregated before any shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.operators.skew import skew_join
from ratelake.workspace import ScratchFolder


@dataclass(frozen=True)
class BootstrapConfig:
    """Iteration limit and thresholds for bootstrapping.

    A pattern is assigned the kind with the highest support. Its confidence is that support divided by its weighted
    instance total plus one, where other kinds have full weight and unknown instances have `unknown_weight`. It is
    trusted if it has at least `min_instances` distinct instances of its kind and reaches `min_confidence`.
    """

    rounds: int = 3
    min_instances: int = 5
    min_confidence: float = 0.75
    unknown_weight: float = 0.1

    def discover(
        self, edges: DataFrame, seeds: DataFrame, scratch: ScratchFolder
    ) -> DataFrame:
        """Return the `instance`, `kind` and `confidence` of each non-seed instance discovered from the seeds.

        `edges` holds distinct pairs of `pattern` and `instance`, and `seeds` one `kind` per `instance`. Stops early
        if a round discovers no new instances.
        """
        seeds = seeds.selectExpr("instance", "kind", "1D AS confidence")
        discovered, count = seeds.limit(0), 0
        for _ in range(self.rounds):
            patterns = scratch.keep(
                self.trusted_patterns(edges, seeds.union(discovered))
            )
            candidates = _score_instances(edges, patterns).join(
                seeds, "instance", "left_anti"
            )
            discovered = scratch.keep(
                _get_top_per_key(
                    candidates.union(discovered), "instance", "confidence", "kind"
                ).select(*seeds.columns)
            )
            count, previous_count = discovered.count(), count
            if count == previous_count:
                break
        return discovered

    def trusted_patterns(
        self, edges: DataFrame, known_instances: DataFrame
    ) -> DataFrame:
        """Score patterns against the known instances and return `pattern`, `kind` and `confidence` for trusted ones."""
        support_by_kind = (
            skew_join(edges, known_instances, ["instance"])
            .groupBy("pattern", "kind")
            .agg(
                F.expr("coalesce(sum(confidence), 0) AS support"),
                F.expr("count(*) AS instances"),
            )
        )
        weight = F.expr(
            f"sum(if(kind IS NULL, {self.unknown_weight}D * instances, support)) + 1 AS weight"
        )
        return (
            support_by_kind.groupBy("pattern")
            .agg(
                F.expr(
                    "max(struct(round(support, 9) AS support, kind, instances)) AS best"
                ),
                weight,
            )
            .filter(f"best.instances >= {self.min_instances} AND best.kind IS NOT NULL")
            # Round so that floating-point summation order doesn't affect the threshold check.
            .selectExpr(
                "pattern", "best.kind", "round(best.support / weight, 9) AS confidence"
            )
            .filter(f"confidence >= {self.min_confidence}D")
        )


def _score_instances(edges: DataFrame, patterns: DataFrame) -> DataFrame:
    """Score each (instance, kind) pair as the noisy-OR of its patterns' confidences."""
    confidence = F.expr(
        "round(1 - exp(sum(ln(greatest(1 - confidence, 1e-9)))), 9) AS confidence"
    )
    return (
        skew_join(edges, patterns, ["pattern"], "inner")
        .groupBy("instance", "kind")
        .agg(confidence)
    )


def _get_top_per_key(df: DataFrame, key: str, *order_cols: str) -> DataFrame:
    return (
        df.groupBy(key)
        .agg(F.max(F.struct(*order_cols)).alias("best"))
        .select(key, "best.*")
    )
