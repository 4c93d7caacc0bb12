"""Every job of the library by name, for the command line and for tests.

Each job is a function of ``(spark, root)`` returning a DataFrame, where
``root`` is a folder of ``<table>.parquet`` tables.
"""

from __future__ import annotations

from . import log_jobs, prepare, profiles, run_reports, scoring_jobs, sweep, training_jobs

JOBS = {
    # ingestion and preparation
    "ingest_classification_samples": prepare.ingest_classification_samples,
    "ingest_regression_samples": prepare.ingest_regression_samples,
    "prepare_classification_splits": prepare.prepare_classification_splits,
    "prepare_regression_splits": prepare.prepare_regression_splits,
    "prepare_unscaled_splits": prepare.prepare_unscaled_splits,
    "project_features_target": prepare.project_features_target,
    "dedupe_exact_rows": prepare.dedupe_exact_rows,
    "duplicate_audit": prepare.duplicate_audit,
    "approx_distinct_samples": prepare.approx_distinct_samples,
    "stratified_split": prepare.stratified_split,
    "plain_split": prepare.plain_split,
    "fit_scaler": prepare.fit_scaler_job,
    "standardize_features": prepare.standardize_features,
    "split_leakage_audit": prepare.split_leakage_audit,
    # profiles
    "missing_value_counts": profiles.missing_value_counts,
    "column_profile": profiles.column_profile,
    "describe_columns": profiles.describe_columns,
    "approx_describe_columns": profiles.approx_describe_columns,
    "class_distribution": profiles.class_distribution,
    "box_stats_before_after_scaling": profiles.box_stats_before_after_scaling,
    "target_histogram": profiles.target_histogram,
    "target_density": profiles.target_density,
    "correlation_matrix": profiles.correlation_matrix,
    "pairwise_class_bins": profiles.pairwise_class_bins,
    "class_feature_density": profiles.class_feature_density,
    # scoring and metrics
    "dense_layer_projection": scoring_jobs.dense_layer_projection,
    "activation_transform": scoring_jobs.activation_transform,
    "batch_score": scoring_jobs.batch_score,
    "batch_score_checkpoint": scoring_jobs.batch_score_checkpoint,
    "mse_by_run": scoring_jobs.mse_by_run,
    "mae_by_run": scoring_jobs.mae_by_run,
    "bce_by_run": scoring_jobs.bce_by_run,
    "accuracy_by_run": scoring_jobs.accuracy_by_run,
    "heldout_evaluation": scoring_jobs.heldout_evaluation,
    "checkpoint_drift": scoring_jobs.checkpoint_drift,
    "model_quality_by_split": scoring_jobs.model_quality_by_split,
    # training
    "epoch_shuffle_order": training_jobs.epoch_shuffle_order,
    "minibatch_assignment": training_jobs.minibatch_assignment,
    "gradient_aggregate": training_jobs.gradient_aggregate,
    "train_sgd": training_jobs.train_sgd,
    "train_momentum": training_jobs.train_momentum,
    "train_adabelief": training_jobs.train_adabelief,
    "fit_with_history": training_jobs.fit_with_history,
    "sharded_training": training_jobs.sharded_training,
    "train_best_classifier": training_jobs.train_best_classifier,
    "train_best_regressor": training_jobs.train_best_regressor,
    # configs and sweeps
    "validate_experiment_configs": sweep.validate_experiment_configs,
    "expand_grid": sweep.expand_grid,
    "run_full_study": sweep.run_full_study,
    "evaluate_saved_models": scoring_jobs.evaluate_saved_models,
    "stream_model_quality_by_day": scoring_jobs.stream_model_quality_by_day,
    "run_grid_sweep": sweep.run_grid_sweep,
    "resume_sweep_after_stop": sweep.resume_sweep_after_stop,
    "select_best_config_and_retrain": sweep.select_best_config_and_retrain,
    # run analytics
    "load_run_records": run_reports.load_run_records,
    "loss_curve_table": run_reports.loss_curve_table,
    "convergence_epoch": run_reports.convergence_epoch,
    "derived_run_metrics": run_reports.derived_run_metrics,
    "normalized_best_loss": run_reports.normalized_best_loss,
    "runs_for_problem": run_reports.runs_for_problem,
    "task_group_summary": run_reports.task_group_summary,
    "combined_group_summary": run_reports.combined_group_summary,
    "preferred_order_summary": run_reports.preferred_order_summary,
    "best_group": run_reports.best_group,
    "depth_effect_verdict": run_reports.depth_effect_verdict,
    "matched_optimizer_comparison": run_reports.matched_optimizer_comparison,
    "matched_depth_comparison": run_reports.matched_depth_comparison,
    "matched_learning_rate_comparison": run_reports.matched_learning_rate_comparison,
    "matched_run_curves": run_reports.matched_run_curves,
    "plan_missing_runs": sweep.plan_missing_runs,
    "training_time_report": log_jobs.training_time_report,
    "choose_decision_threshold": scoring_jobs.choose_decision_threshold,
    "pairwise_verdicts": run_reports.pairwise_verdicts,
    "sweep_totals": run_reports.sweep_totals,
    "sweep_convergence_by_config": run_reports.sweep_convergence_by_config,
    "run_leaderboard": run_reports.run_leaderboard,
    "record_consistency_audit": run_reports.record_consistency_audit,
    "canonical_optimizer_names": run_reports.canonical_optimizer_names,
    "analyze_runs_report": run_reports.analyze_runs_report,
    "compare_matched_runs_report": run_reports.compare_matched_runs_report,
    # epoch log, streams and sinks
    "assemble_run_histories": log_jobs.assemble_run_histories,
    "early_stopping_replay": log_jobs.early_stopping_replay,
    "epoch_log_gaps": log_jobs.epoch_log_gaps,
    "stream_epoch_log_to_history": log_jobs.stream_epoch_log_to_history,
    "stream_live_run_status": log_jobs.stream_live_run_status,
    "stream_optimizer_summary": log_jobs.stream_optimizer_summary,
    "stream_early_stop_monitor": log_jobs.stream_early_stop_monitor,
    "stream_daily_scan_counts": log_jobs.stream_daily_scan_counts,
    "export_run_summary_csv": log_jobs.export_run_summary_csv,
    "export_full_results_json": log_jobs.export_full_results_json,
    "upsert_run_records": log_jobs.upsert_run_records,
}
