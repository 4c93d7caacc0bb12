"""Run analytics: operators over tables of finished run records.

They work on any number of runs.  Per-run curve metrics are array
expressions inside the run's row; grouping uses hash aggregation with
map-side partial aggregation, so a problem or config that owns a large share
of all runs does not pile up in one task.  No operator here runs Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.common import (TASKS, canonical_optimizer, is_finite, is_missing,
                                norm_name)
from ..functions.curves import (band_tolerance, convergence_epoch, last_value,
                                min_finite)

# Preferred listing orders of the summary groups.
OPTIMIZER_ORDER = ["sgd", "momentum", "adabelief"]
ARCHITECTURE_ORDER = ["A1", "A2"]
LEARNING_RATE_ORDER = [0.1, 0.001]


# ---------------------------------------------------------------- reduction

HISTORIES = ["train_loss_history", "val_loss_history", "val_metric_history"]
GRID_TAGS = ["config_id", "problem_name", "architecture", "optimizer", "learning_rate", "batch"]


def current_records(runs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One record per ``run_id``: the latest ``finished_at`` wins.

    Ties go to the larger ``test_metric`` (NULL counts as smallest); exact
    copies count once.  Implemented as a ``max_by`` hash aggregate, which
    combines map-side, instead of a window that would sort every record of a
    run in one task.  A hash of the kept columns breaks any remaining tie so
    the result never depends on input order.

    ``keep`` names the columns the caller needs; only those (plus the key
    and the ordering columns) are read, so jobs that do not need the
    per-epoch histories never scan them.
    """
    if keep is None:
        cols = runs.columns
    else:
        want = ["run_id", "finished_at", "test_metric", *keep]
        cols = [c for c in runs.columns if c in set(want)]
    runs = runs.select(*cols)
    order = F.struct(F.col("finished_at"), F.col("test_metric"),
                     F.xxhash64(*[F.col(c) for c in cols]))
    return (runs.groupBy("run_id")
            .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("_r"))
            .select("_r.*"))


def config_tasks(configs: DataFrame) -> DataFrame:
    """``(config_id, task)`` for configs whose task is classification or regression."""
    task = norm_name("task_type")
    return (configs.select("config_id", task.alias("task"))
            .where(F.col("task").isin(*TASKS)))


def with_task(runs: DataFrame, configs: DataFrame) -> DataFrame:
    """Attach each run's task from its config; runs without one are left out."""
    return runs.join(config_tasks(configs), "config_id", "inner")


def canonicalize(runs: DataFrame) -> DataFrame:
    """Replace the optimizer spelling with its canonical name."""
    return runs.withColumn("optimizer", canonical_optimizer("optimizer"))


def load_runs(runs: DataFrame, configs: DataFrame) -> DataFrame:
    """Current, canonical runs with their task and a history consistency flag.

    ``history_ok`` holds when all three histories are present and each has
    exactly ``epochs_ran`` elements (non-finite values are fine).
    """
    cur = canonicalize(current_records(runs, [*GRID_TAGS, "epochs_ran", "test_loss",
                                              *HISTORIES]))
    n = F.col("epochs_ran")
    ok = F.coalesce(
        F.col("train_loss_history").isNotNull() & F.col("val_loss_history").isNotNull()
        & F.col("val_metric_history").isNotNull()
        & (F.size("train_loss_history") == n) & (F.size("val_loss_history") == n)
        & (F.size("val_metric_history") == n), F.lit(False))
    return (with_task(cur, configs)
            .select("run_id", "problem_name", "task", "architecture", "optimizer", "batch",
                    "learning_rate", "epochs_ran", "test_loss", "test_metric",
                    ok.alias("history_ok")))


# ---------------------------------------------------------- per-run metrics

def with_curve_metrics(runs: DataFrame) -> DataFrame:
    """Add convergence, min_val_loss, final losses, size-based epochs and tolerance."""
    h = F.col("train_loss_history")
    return runs.withColumns({
        "convergence": convergence_epoch(h),
        "min_val_loss": min_finite("val_loss_history"),
        "final_train_loss": last_value(h),
        "final_val_loss": last_value("val_loss_history"),
        "history_epochs": F.size(h),
        "tolerance": band_tolerance(last_value(h)),
    })


def with_norm_loss(runs: DataFrame, problem_col: str = "problem_name") -> DataFrame:
    """Min-max normalise ``min_val_loss`` within each problem.

    Bounds come from a grouped aggregate joined back on the problem; the
    bounds side has one row per problem, so adaptive execution broadcasts it
    and the run table is never shuffled by a (possibly hot) problem name.
    """
    bounds = (runs.groupBy(problem_col)
              .agg(F.min("min_val_loss").alias("_lo"), F.max("min_val_loss").alias("_hi")))
    m, lo, hi = F.col("min_val_loss"), F.col("_lo"), F.col("_hi")
    norm = (F.when(m.isNull(), F.lit(None).cast("double"))
            .when(hi == lo, F.lit(0.0))
            .otherwise((m - lo) / (hi - lo)))
    return runs.join(bounds, problem_col, "left").withColumn("norm_loss", norm).drop("_lo", "_hi")


def analysed_runs(runs: DataFrame) -> DataFrame:
    """Current canonical runs with curve metrics and normalised loss."""
    return with_norm_loss(with_curve_metrics(canonicalize(current_records(
        runs, [*GRID_TAGS, "train_loss_history", "val_loss_history"]))))


def derived_metrics(runs: DataFrame) -> DataFrame:
    """Per-run derived metrics table."""
    d = with_curve_metrics(current_records(
        runs, ["best_val_loss", "train_loss_history", "val_loss_history"]))
    return d.select("run_id", "min_val_loss", "best_val_loss", "final_train_loss",
                    "final_val_loss", F.col("history_epochs").alias("epochs_ran"),
                    "tolerance", "convergence")


def convergence_table(runs: DataFrame) -> DataFrame:
    return current_records(runs, ["train_loss_history"]).select(
        "run_id", convergence_epoch("train_loss_history").alias("convergence_epoch"))


def normalized_loss_table(runs: DataFrame) -> DataFrame:
    d = with_norm_loss(with_curve_metrics(current_records(
        runs, ["problem_name", "train_loss_history", "val_loss_history"])))
    return d.select("run_id", "problem_name", "min_val_loss", "norm_loss")


def filter_problem(runs: DataFrame, problem: str | None) -> DataFrame:
    """Keep one problem's runs (exact match); ``None`` keeps every run."""
    return runs if problem is None else runs.where(F.col("problem_name") == F.lit(problem))


def runs_for_problem(runs: DataFrame, problem: str | None) -> DataFrame:
    """Current runs (reduced first, then filtered) of one problem, or all runs."""
    cur = filter_problem(canonicalize(current_records(runs, GRID_TAGS)), problem)
    return cur.select("run_id", "problem_name", "architecture", "optimizer",
                      "learning_rate", "batch", "test_metric")


# ---------------------------------------------------------------- summaries

def _by_dimension(df: DataFrame) -> DataFrame:
    """One row per run and dimension (optimizer, architecture) with its group."""
    pairs = F.array(
        F.struct(F.lit("optimizer").alias("dimension"), F.col("optimizer").alias("grp")),
        F.struct(F.lit("architecture").alias("dimension"), F.col("architecture").alias("grp")))
    return df.withColumn("_d", F.explode(pairs)).select("*", "_d.dimension", "_d.grp").drop("_d")


def task_group_summary(analysed: DataFrame) -> DataFrame:
    """Per problem and group: runs, mean convergence, mean min_val_loss."""
    return (_by_dimension(analysed).groupBy("problem_name", "dimension", "grp")
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.avg("convergence").alias("mean_convergence"),
                 F.avg("min_val_loss").alias("mean_min_val_loss")))


def combined_group_summary(analysed: DataFrame) -> DataFrame:
    """Across problems, per group: runs, mean convergence, mean normalised loss."""
    return (_by_dimension(analysed).groupBy("dimension", "grp")
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.avg("convergence").alias("mean_convergence"),
                 F.avg("norm_loss").alias("mean_norm_loss")))


def best_test_metrics(runs: DataFrame, configs: DataFrame) -> DataFrame:
    """Each problem's best test metric by optimizer and architecture: highest accuracy or lowest MAE."""
    tested = with_task(canonicalize(current_records(runs, GRID_TAGS)), configs)
    tested = tested.where(is_finite("test_metric")).withColumn(
        "test_metric", F.when(F.col("task") == "classification", F.col("test_metric")).otherwise(-F.col("test_metric")))
    return (_by_dimension(tested).groupBy(F.col("problem_name").alias("scope"), "dimension", "grp")
            .agg(F.abs(F.max("test_metric")).alias("best_metric")))


def all_scope_summary(analysed: DataFrame) -> DataFrame:
    """Per-problem and cross-problem summaries in one aggregation.

    ``scope`` is the problem name or ``'all'``; ``mean_loss`` is the mean
    min_val_loss within a problem and the mean normalised loss across them.
    """
    scopes = F.array(
        F.struct(F.col("problem_name").alias("scope"), F.col("min_val_loss").alias("loss")),
        F.struct(F.lit("all").alias("scope"), F.col("norm_loss").alias("loss")))
    d = (_by_dimension(analysed).withColumn("_s", F.explode(scopes))
         .select("_s.scope", "dimension", "grp", "convergence", "_s.loss"))
    return (d.groupBy("scope", "dimension", "grp")
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.avg("convergence").alias("mean_convergence"),
                 F.avg("loss").alias("mean_loss")))


def _preferred_position(dimension: Column, grp: Column) -> Column:
    opt = F.array(*[F.lit(v) for v in OPTIMIZER_ORDER])
    arch = F.array(*[F.lit(v) for v in ARCHITECTURE_ORDER])
    return (F.when(dimension == "optimizer", F.array_position(opt, grp))
            .when(dimension == "architecture", F.array_position(arch, grp))
            .otherwise(F.lit(0))).cast("int")


def preferred_order_summary(analysed: DataFrame) -> DataFrame:
    """The cross-problem summary listed in the preferred group order.

    Groups outside the preferred lists are dropped.  The result is tiny (at
    most five rows), so the final sort is cheap.
    """
    s = combined_group_summary(analysed)
    pos = _preferred_position(F.col("dimension"), F.col("grp"))
    return (s.withColumn("position", pos).where(F.col("position") > 0)
            .orderBy(F.when(F.col("dimension") == "optimizer", 0).otherwise(1), "position")
            .select("dimension", "grp", "position", "runs", "mean_convergence",
                    "mean_norm_loss"))


def best_group(analysed: DataFrame) -> DataFrame:
    """Arg-min group per dimension and field; ties to the group with the smallest run_id."""
    g = (_by_dimension(analysed).groupBy("dimension", "grp")
         .agg(F.avg("convergence").alias("mean_convergence"),
              F.avg("norm_loss").alias("mean_norm_loss"),
              F.min("run_id").alias("first_run")))
    fields = F.array(
        F.struct(F.lit("mean_convergence").alias("field"),
                 F.col("mean_convergence").alias("value")),
        F.struct(F.lit("mean_norm_loss").alias("field"), F.col("mean_norm_loss").alias("value")))
    long = (g.withColumn("_f", F.explode(fields))
            .select("dimension", "grp", "first_run", "_f.field", "_f.value")
            .where(F.col("value").isNotNull()))
    return (long.groupBy("dimension", "field")
            .agg(F.min_by(F.struct("grp", "value"),
                          F.struct("value", "first_run")).alias("_w"))
            .select("dimension", "field", F.col("_w.grp").alias("grp"),
                    F.col("_w.value").alias("value")))


def architecture_depths(configs: DataFrame) -> DataFrame:
    """``(config_id, architecture, depth)``: hidden layers of each named stack.

    The first architecture with a given name in a config wins.
    """
    a = configs.select("config_id", F.posexplode("architectures").alias("_pos", "_a"))
    a = a.select("config_id", "_pos", F.col("_a.name").alias("architecture"),
                 (F.size("_a.layers") - 1).alias("depth"))
    return (a.where(F.col("architecture").isNotNull())
            .groupBy("config_id", "architecture")
            .agg(F.min_by("depth", "_pos").alias("depth")))


def depth_effect_verdict(analysed: DataFrame, configs: DataFrame) -> DataFrame:
    """Which depth converges fastest, which reaches the lowest normalised loss."""
    d = analysed.join(architecture_depths(configs), ["config_id", "architecture"], "inner")
    per = (d.groupBy("depth")
           .agg(F.avg("convergence").alias("c"), F.avg("norm_loss").alias("l")))
    # min_by skips NULL orderings, so depths without a mean never win.
    out = per.agg(
        F.min_by("depth", F.when(F.col("c").isNotNull(), F.struct("c", "depth"))
                 ).alias("faster_depth"),
        F.min_by("depth", F.when(F.col("l").isNotNull(), F.struct("l", "depth"))
                 ).alias("better_depth"))
    return out.select(F.col("faster_depth").cast("int"), F.col("better_depth").cast("int"),
                      (F.col("faster_depth") == F.col("better_depth")).alias("agree"))


# -------------------------------------------------------- matched comparisons

MATCH_GROUPS = {
    "optimizer": ["config_id", "architecture", "learning_rate", "batch"],
    "architecture": ["config_id", "optimizer", "learning_rate", "batch"],
    "learning_rate": ["config_id", "architecture", "optimizer", "batch"],
}
MATCH_VALUES = {
    "optimizer": OPTIMIZER_ORDER,
    "architecture": ARCHITECTURE_ORDER,
    "learning_rate": LEARNING_RATE_ORDER,
}


def matched_comparison(runs: DataFrame, factor: str, values: list | None = None,
                       setting: dict | None = None) -> DataFrame:
    """Line up current runs that differ only in ``factor``.

    Runs whose factor is in ``values`` are grouped on the other factors;
    a group is complete when it has exactly one run per listed value.  With
    ``setting`` (a dict of fixed factor values) only that group is returned
    and an incomplete group raises ``ValueError``.
    """
    values = list(values or MATCH_VALUES[factor])
    group_cols = MATCH_GROUPS[factor]
    cur = with_curve_metrics(canonicalize(current_records(
        runs, [*GRID_TAGS, "train_loss_history", "val_loss_history"])))
    kept = cur.where(F.col(factor).isin(*values))
    if setting:
        for k, v in setting.items():
            kept = kept.where(F.col(k) == F.lit(v))
    stats = (kept.groupBy(*group_cols)
             .agg(F.count(F.lit(1)).alias("_n"),
                  F.size(F.collect_set(factor)).alias("_nd")))
    complete = (F.col("_n") == len(values)) & (F.col("_nd") == len(values))
    out = (kept.join(stats, group_cols, "inner")
           .withColumn("complete", complete)
           .withColumn("position",
                       F.array_position(F.array(*[F.lit(v) for v in values]),
                                        F.col(factor)).cast("int"))
           .select("run_id", *group_cols, factor, "position", "complete", "convergence",
                   "final_train_loss", "final_val_loss"))
    if setting:
        rows = out.select("complete").distinct().collect()
        if len(rows) != 1 or not rows[0]["complete"]:
            n = out.count()
            raise ValueError(
                f"setting {setting} needs exactly one run per {factor} in {values}; found {n} runs")
    return out


def matched_groups(runs: DataFrame) -> DataFrame:
    """Every complete matched group of any factor, found in one aggregate.

    One row per group: ``factor``, the settings its runs share (the factor's
    own column is NULL) and ``members``, their run ids in listing order.
    """
    cur = canonicalize(current_records(runs, GRID_TAGS))
    sides = []
    for factor, values in MATCH_VALUES.items():
        place = F.array_position(F.array(*map(F.lit, values)), F.col(factor)).cast("int")
        fixed = [(F.col(c) if c in MATCH_GROUPS[factor] else F.lit(None).cast(cur.schema[c].dataType)).alias(c)
                 for c in ("config_id", "batch", *MATCH_VALUES)]
        sides.append(F.struct(F.lit(factor).alias("factor"), F.lit(len(values)).alias("size"),
                              place.alias("position"), *fixed))
    most = max(map(len, MATCH_VALUES.values()))
    at = [F.col("position") == i for i in range(1, most + 1)]
    groups = (cur.select("run_id", F.explode(F.array(*sides)).alias("_s")).select("run_id", "_s.*")
              .where(F.col("position") > 0)
              .groupBy("factor", "size", "config_id", "batch", *MATCH_VALUES)
              .agg(*[F.count(F.when(c, 1)).alias(f"_n{i}") for i, c in enumerate(at)],
                   *[F.max(F.when(c, F.col("run_id"))).alias(f"_r{i}") for i, c in enumerate(at)]))
    once = [F.col(f"_n{i}") == (F.col("size") > i).cast("int") for i in range(most)]
    members = F.slice(F.array(*[F.col(f"_r{i}") for i in range(most)]), F.lit(1), F.col("size"))
    return groups.where(F.forall(F.array(*once), lambda x: x)).select(
        "factor", "config_id", "batch", *MATCH_VALUES, members.alias("members"))


def matched_curves(runs: DataFrame, factor: str | None = None,
                   setting: dict | None = None) -> DataFrame:
    """Loss curves of runs that differ in one factor only, one row per run and epoch.

    ``factor`` and ``setting`` (a value for each of the factor's fixed
    columns) ask for one comparison; ``ValueError`` if it isn't complete.
    ``end_epoch`` is the length of the training history; a loss past the end
    of its history is NULL.
    """
    groups = matched_groups(runs)
    if factor is not None:
        fixed = MATCH_GROUPS[factor]
        if set(setting or {}) != set(fixed):
            raise ValueError(f"a comparison by {factor} needs a value for each of {fixed}")
        groups = groups.where(F.col("factor") == factor)
        for column, value in setting.items():
            groups = groups.where(F.col(column) == F.lit(value))
        if groups.isEmpty():
            raise ValueError(f"no complete comparison by {factor} at {setting}")
    lined = groups.select("factor", F.col("members")[0].alias("first_run_id"),
                          F.posexplode("members").alias("_p", "run_id"))
    curves = current_records(runs, ["train_loss_history", "val_loss_history"])
    length = lambda c: F.coalesce(F.array_size(c), F.lit(0))
    train, val = F.col("train_loss_history"), F.col("val_loss_history")
    longest = F.greatest(length(train), length(val))
    return (lined.join(curves, "run_id").where(longest > 0)
            .select("factor", "first_run_id", "run_id", (F.col("_p") + 1).alias("position"),
                    train, val, F.explode(F.sequence(F.lit(1), longest)).alias("epoch"))
            .select("factor", "first_run_id", "run_id", "position", "epoch",
                    F.get(train, F.col("epoch") - 1).alias("train_loss"),
                    F.get(val, F.col("epoch") - 1).alias("val_loss"),
                    length(train).alias("end_epoch")))


def missing_runs(grid: DataFrame, runs: DataFrame) -> DataFrame:
    """Grid points without a run of finite ``test_metric``, and how many runs failed there."""
    point = ["config_id", "architecture", "optimizer", "learning_rate", "batch"]
    tried = (canonicalize(current_records(runs, GRID_TAGS)).groupBy(*point)
             .agg(F.count(F.lit(1)).alias("failed_runs"),
                  F.count(F.when(is_finite("test_metric"), 1)).alias("_usable")))
    return (grid.join(tried, point, "left").where(F.coalesce("_usable", F.lit(0)) == 0)
            .select("config_id", "grid_pos", "problem_name", "architecture", "optimizer",
                    "learning_rate", "batch", F.coalesce("failed_runs", F.lit(0)).alias("failed_runs")))


def _winner(a: Column, b: Column) -> Column:
    bad = a.isNull() | b.isNull() | F.isnan(a.cast("double")) | F.isnan(b.cast("double"))
    return (F.when(bad, F.lit("tie")).when(a < b, F.lit("first"))
            .when(a > b, F.lit("second")).otherwise(F.lit("tie")))


def pairwise_verdicts(runs: DataFrame) -> DataFrame:
    """Winner per complete matched pair on convergence and final losses.

    Each pair is found with one grouped aggregate over the fixed factors
    (each side's single run carried as a struct), not a self-join.
    """
    cur = with_curve_metrics(canonicalize(current_records(
        runs, [*GRID_TAGS, "train_loss_history", "val_loss_history"])))
    out = None
    for factor in ("architecture", "learning_rate"):
        first, second = MATCH_VALUES[factor]
        g = MATCH_GROUPS[factor]
        side = (F.when(F.col(factor) == F.lit(first), 1)
                .when(F.col(factor) == F.lit(second), 2))
        m = F.struct("run_id", "convergence", "final_train_loss", "final_val_loss")
        pairs = (cur.withColumn("_side", side).where(F.col("_side").isNotNull())
                 .groupBy(*g)
                 .agg(F.count(F.when(F.col("_side") == 1, 1)).alias("_n1"),
                      F.count(F.when(F.col("_side") == 2, 1)).alias("_n2"),
                      F.max(F.when(F.col("_side") == 1, m)).alias("a"),
                      F.max(F.when(F.col("_side") == 2, m)).alias("b"))
                 .where((F.col("_n1") == 1) & (F.col("_n2") == 1))
                 .select(F.lit(factor).alias("factor"),
                         F.col("a.run_id").alias("first_run_id"),
                         F.col("b.run_id").alias("second_run_id"),
                         _winner(F.col("a.convergence"), F.col("b.convergence")).alias("conv_winner"),
                         _winner(F.col("a.final_train_loss"),
                                 F.col("b.final_train_loss")).alias("train_winner"),
                         _winner(F.col("a.final_val_loss"),
                                 F.col("b.final_val_loss")).alias("val_winner")))
        out = pairs if out is None else out.unionByName(pairs)
    return out


# ------------------------------------------------------------ other reports

def loss_curve_table(runs: DataFrame) -> DataFrame:
    """Long table of train/val loss and val metric by 1-based epoch per run."""
    cur = current_records(runs, ["epochs_ran", *HISTORIES])
    sizes = [F.coalesce(F.size(c), F.lit(0)) for c in
             ("train_loss_history", "val_loss_history", "val_metric_history")]
    m = F.greatest(*sizes)
    ep = F.when(m > 0, F.sequence(F.lit(1), m)).otherwise(F.array().cast("array<int>"))
    e = F.col("epoch")
    return (cur.select("run_id", "epochs_ran", "train_loss_history", "val_loss_history",
                       "val_metric_history", F.explode(ep).alias("epoch"))
            .select("run_id", e.cast("int").alias("epoch"),
                    F.try_element_at("train_loss_history", e).alias("train_loss"),
                    F.try_element_at("val_loss_history", e).alias("val_loss"),
                    F.try_element_at("val_metric_history", e).alias("val_metric"),
                    F.col("epochs_ran").alias("end_epoch")))


def sweep_totals(runs: DataFrame) -> DataFrame:
    """Per problem: runs, epochs trained, runs stopped early, mean test metric."""
    cur = current_records(runs, ["problem_name", "epochs_ran", "stopped_early"])
    tm = F.col("test_metric")
    return (cur.groupBy("problem_name")
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.sum(F.col("epochs_ran").cast("long")).alias("epochs_trained"),
                 F.count(F.when(F.col("stopped_early"), 1)).alias("runs_stopped_early"),
                 F.avg(F.when(~is_missing(tm), tm)).alias("mean_test_metric")))


def sweep_convergence_by_config(runs: DataFrame) -> DataFrame:
    """Per config: how many of its grid runs stopped early and how widely
    their best validation losses spread.

    A config whose runs rarely stop early, or whose best losses span orders
    of magnitude, has a grid that is too wide (learning rates or batch sizes
    that never converge).  ``best_loss`` is a run's least finite validation
    loss; runs without one count in ``runs`` but not in the loss columns.
    """
    cur = current_records(runs, ["config_id", "problem_name", "stopped_early",
                                 "val_loss_history"])
    b = min_finite("val_loss_history")
    per = cur.select("config_id", "problem_name", "stopped_early", b.alias("_b"))
    g = (per.groupBy("config_id", "problem_name")
         .agg(F.count(F.lit(1)).alias("runs"),
              F.count(F.when(F.col("stopped_early"), 1)).alias("stopped_early_runs"),
              F.count("_b").alias("runs_with_loss"),
              F.min("_b").alias("best_loss_min"), F.max("_b").alias("best_loss_max"),
              F.avg("_b").alias("best_loss_mean"),
              F.stddev_samp("_b").alias("best_loss_stddev")))
    return g.select(
        "config_id", "problem_name", "runs", "stopped_early_runs",
        (F.col("stopped_early_runs") / F.col("runs")).alias("stopped_early_share"),
        "runs_with_loss", "best_loss_min", "best_loss_max",
        (F.col("best_loss_max") - F.col("best_loss_min")).alias("best_loss_range"),
        "best_loss_mean", "best_loss_stddev")


def run_leaderboard(runs: DataFrame, configs: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best runs per problem by held-out metric.

    Classification ranks by accuracy descending, regression by MAE ascending,
    ties to the smaller run_id.  The rank filter lets Spark insert a
    map-side per-group limit before the shuffle, so a problem with a huge
    number of runs sends at most ``k`` rows per map task.
    """
    from pyspark.sql import Window
    cur = with_task(canonicalize(current_records(runs, GRID_TAGS)), configs)
    cur = cur.where(~is_missing("test_metric"))
    key = F.when(F.col("task") == "classification", -F.col("test_metric")).otherwise(
        F.col("test_metric"))
    w = Window.partitionBy("problem_name").orderBy(key, F.col("run_id"))
    return (cur.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("problem_name", F.col("rank").cast("int"), "run_id", "optimizer",
                    "architecture", "learning_rate", "batch", "test_metric"))


def record_consistency_audit(runs: DataFrame) -> DataFrame:
    """Check each current record against the training rules."""
    cur = current_records(runs, ["epochs_ran", *HISTORIES, "stopped_early", "epochs",
                                 "best_epoch", "best_val_loss", "early_stopping",
                                 "min_epochs_before_early_stop", "patience"])
    n = F.col("epochs_ran")
    lengths = (F.col("train_loss_history").isNotNull() & F.col("val_loss_history").isNotNull()
               & F.col("val_metric_history").isNotNull()
               & (F.size("train_loss_history") == n) & (F.size("val_loss_history") == n)
               & (F.size("val_metric_history") == n))
    stop = F.col("stopped_early") == (n < F.col("epochs"))
    be = F.col("best_epoch")
    elem = F.when((be >= 1) & (be <= F.size("val_loss_history")),
                  F.try_element_at("val_loss_history", be))
    best = (be >= 1) & (be <= n) & elem.isNotNull() & (F.col("best_val_loss") == elem)
    warm = F.col("min_epochs_before_early_stop") + F.col("patience")
    known = F.col("early_stopping").isNotNull() & n.isNotNull() & F.col("epochs").isNotNull() & warm.isNotNull()
    earliest = known & (~F.col("early_stopping") | (n >= F.least(F.col("epochs"), warm)))
    return cur.select(
        "run_id",
        F.coalesce(lengths, F.lit(False)).alias("lengths_ok"),
        F.coalesce(stop, F.lit(False)).alias("stop_flag_ok"),
        F.coalesce(best, F.lit(False)).alias("best_ok"),
        F.coalesce(earliest, F.lit(False)).alias("earliest_stop_ok"))


def canonical_optimizer_names(*tables: DataFrame) -> DataFrame:
    """Every stored optimizer spelling with its canonical name and row count."""
    from ..functions.common import strict_optimizer
    spellings = None
    for t in tables:
        s = t.select(F.col("optimizer").alias("raw"))
        spellings = s if spellings is None else spellings.unionByName(s)
    return (spellings.groupBy("raw").agg(F.count(F.lit(1)).alias("rows"))
            .select("raw", strict_optimizer("raw").alias("canonical"), "rows"))
