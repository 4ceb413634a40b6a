"""Category encoders: train target means, label vocabularies, out-of-fold means.

Per-key statistics are small aggregates joined back to the rows; Spark chooses from their
size how to join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.columns import null_as_text
from panelcast.operators.running import with_global_position
from panelcast.spec import DEFAULT_SPEC, PanelSpec


def target_mean_lookup(train: DataFrame, cols, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Unweighted mean target and row count per non-null value of each column, in one pass:
    column_name, value, mean_target, n_rows."""
    keys = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
    return (train.select(F.inline(keys), spec.target).where("value IS NOT NULL").groupBy("column_name", "value")
            .agg(F.avg(spec.target).alias("mean_target"), F.count(F.lit(1)).alias("n_rows")))


def apply_target_mean(df: DataFrame, lookup: DataFrame, col: str, name: str, default: float = 0.0) -> DataFrame:
    """Write the key's train mean to ``name``; unseen and NULL keys get ``default``."""
    means = lookup.where(F.col("column_name") == col).select(F.col("value").alias("_key"), F.col("mean_target").alias("_enc"))
    out = df.join(means, F.col(col).cast("string") == F.col("_key"), "left")
    return out.withColumn(name, F.coalesce(F.col("_enc"), F.lit(default))).drop("_key", "_enc")


def label_vocabulary(frames: list[DataFrame], cols) -> DataFrame:
    """0-based rank of every distinct value (as text, NULL as 'None') of each column
    over all ``frames``, in code-point order. Ranks come from a distributed sort."""
    out = None
    for c in cols:
        vals = None
        for f in frames:
            v = f.select(null_as_text(c).alias("value"))
            vals = v if vals is None else vals.unionByName(v)
        vocab = with_global_position(vals.distinct(), [F.col("value").asc()], "_pos")
        t = vocab.select(F.lit(c).alias("column_name"), "value", (F.col("_pos") - 1).cast("long").alias("label"))
        out = t if out is None else out.unionByName(t)
    return out


def label_encode(df: DataFrame, vocabulary: DataFrame, cols) -> DataFrame:
    """Replace each column by its label in ``vocabulary``."""
    out = df
    for c in cols:
        labels = vocabulary.where(F.col("column_name") == c).select(F.col("value").alias("_v"), F.col("label").alias("_l"))
        out = out.withColumn("_v", null_as_text(c)).join(labels, "_v", "left").withColumn(c, F.col("_l")).drop("_v", "_l")
    return out


def out_of_fold_means(df: DataFrame, cols, folds: int = 5, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per row, the mean target of the same non-null key in all other folds, the fold
    being ``time mod folds``. Output columns ``fold`` and ``<col>_oof_mean``."""
    fold = (F.col(spec.time) % folds).cast("long")
    out = df.withColumn("fold", fold)
    y = F.col(spec.target)
    for c in cols:
        per = (out.where(F.col(c).isNotNull()).groupBy(c, "fold")
               .agg(F.sum(y).alias("_fs"), F.count(y).alias("_fn")))
        tot = per.groupBy(c).agg(F.sum("_fs").alias("_ts"), F.sum("_fn").alias("_tn"))
        lk = (per.join(tot, c)
              .select(c, "fold", F.when(F.col("_tn") - F.col("_fn") > 0,
                                        (F.col("_ts") - F.col("_fs")) / (F.col("_tn") - F.col("_fn"))).alias(f"{c}_oof_mean")))
        out = out.join(lk, [c, "fold"], "left")
    return out
