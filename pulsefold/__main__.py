"""Command line: run one batch job over a folder of topic dumps and write its result.

    python -m pulsefold component_health --data /data/topics --out /out/component_health
    python -m pulsefold --list
"""

from __future__ import annotations

import argparse

from pulsefold.plans import archive, availability, compaction, corrections, health, ingest, monitoring, registry, snapshots, text, windows

JOBS = {
    "read_report_records": ingest.read_report_records,
    "decode_reports": ingest.decode_reports,
    "report_rejects": ingest.report_rejects,
    "reject_reason_counts": ingest.reject_reason_counts,
    "decode_components": ingest.decode_components,
    "snapshot_rejects": ingest.snapshot_rejects,
    "canonical_report_records": ingest.canonical_report_records,
    "redelivered_records": ingest.redelivered_records,
    "component_health": health.component_health,
    "component_status_history": health.component_status_history,
    "status_transitions": health.status_transitions,
    "ko_episodes": health.ko_episodes,
    "latest_child_status": health.latest_child_status,
    "child_status_changes": health.child_status_changes,
    "held_status_components": health.held_status_components,
    "out_of_order_reports": health.out_of_order_reports,
    "encode_health_records": health.encode_health_records,
    "seed_components": registry.seed_components,
    "seeded_health": registry.seeded_health,
    "unseeded_reports": registry.unseeded_reports,
    "unseeded_key_summary": registry.unseeded_key_summary,
    "idle_seeds": registry.idle_seeds,
    "silent_children": registry.silent_children,
    "unexpected_children": registry.unexpected_children,
    "registry_issues": registry.registry_issues,
    "near_miss_keys": registry.near_miss_keys,
    "near_miss_child_ids": registry.near_miss_child_ids,
    "windowed_health": windows.windowed_health,
    "windowed_health_changelog": windows.windowed_health_changelog,
    "commit_coalesced_changelog": windows.commit_coalesced_changelog,
    "late_report_filter": windows.late_report_filter,
    "windowed_status_counts": windows.windowed_status_counts,
    "held_status_windows": windows.held_status_windows,
    "reopened_windows": windows.reopened_windows,
    "periodic_snapshots": snapshots.periodic_snapshots,
    "health_as_of": snapshots.health_as_of,
    "snapshot_changes": snapshots.snapshot_changes,
    "snapshot_status_counts": snapshots.snapshot_status_counts,
    "merged_snapshot_output": snapshots.merged_snapshot_output,
    "latest_archived_state": archive.latest_archived_state,
    "archive_rollup_check": archive.archive_rollup_check,
    "failing_children_in_archive": archive.failing_children_in_archive,
    "warm_start_health": archive.warm_start_health,
    "status_drift_since_archive": archive.status_drift_since_archive,
    "daily_availability": availability.daily_availability,
    "ko_duration_by_child": availability.ko_duration_by_child,
    "monitoring_sessions": monitoring.monitoring_sessions,
    "producer_quality_report": monitoring.producer_quality_report,
    "producer_disagreements": monitoring.producer_disagreements,
    "co_failing_children": monitoring.co_failing_children,
    "recovery_candidates": monitoring.recovery_candidates,
    "registry_update": corrections.registry_update_job,
    "report_repair": corrections.report_repair_job,
    "report_compaction": compaction.report_compaction_job,
    "text_encoding_errors": text.text_encoding_errors,
    "uppercase_text": text.uppercase_text,
}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="pulsefold", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--data", help="folder holding report_log.parquet, component_registry.parquet, ...")
    parser.add_argument("--out", help="folder to write the result to (parquet)")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return
    if not (args.data and args.out):
        parser.error("--data and --out are required")
    from pyspark.sql import SparkSession

    from pulsefold.session import configure
    from pulsefold.sources.sinks import write_table

    spark = configure(SparkSession.builder.appName(f"pulsefold-{args.job}").getOrCreate())
    write_table(JOBS[args.job](spark, args.data), args.out)


if __name__ == "__main__":
    main()
