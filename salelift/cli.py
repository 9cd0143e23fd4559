"""Command line: run a job over a folder of input tables and store its result.

    python -m salelift.cli list
    python -m salelift.cli run genre_price_report --data /data/store --out /data/reports/genre
    python -m salelift.cli export genre_price_report --data /data/store --out /data/reports/genre

``run`` writes any job's result as Parquet; ``export`` runs a job's own output steps
(CSV with a header, one folder per game, kept models) where the job defines them.
"""

from __future__ import annotations

import argparse

from salelift.plans import catalog, effect_models, episodes, features, pages, players, prices, profiling, reviews, sales, tags
from salelift.session import build_session
from salelift.streaming import jobs as streams

JOBS = {
    "price_change_extraction": prices.price_change_extraction,
    "daily_price_dedup": prices.daily_price_dedup,
    "price_history_inventory": prices.price_history_inventory,
    "game_timeline_preview": prices.game_timeline_preview,
    "review_request_table": prices.review_request_table,
    "change_log_violations": prices.change_log_violations,
    "review_log_snapshots": reviews.review_log_snapshots,
    "review_snapshot_from_log": reviews.review_snapshot_from_log,
    "review_totals_at_changes": reviews.review_totals_at_changes,
    "approx_reviewers_per_game": reviews.approx_reviewers_per_game,
    "change_timeline": episodes.change_timeline,
    "sale_episodes": episodes.sale_episodes,
    "daily_sale_episodes": episodes.daily_sale_episodes,
    "record_low_sale_prices": episodes.record_low_sale_prices,
    "first_episode_per_sale_price": episodes.first_episode_per_sale_price,
    "app_tag_extraction": tags.app_tag_extraction,
    "genre_dictionary": tags.genre_dictionary,
    "category_dictionary": tags.category_dictionary,
    "release_year_extraction": tags.release_year_extraction,
    "payload_status_counts": tags.payload_status_counts,
    "tag_indicator_table": tags.tag_indicator_table,
    "review_snapshot_2018": tags.review_snapshot_2018,
    "summary_fetch_status": tags.summary_fetch_status,
    "clean_player_counts": catalog.clean_player_counts,
    "latest_player_count": catalog.latest_player_count,
    "paid_catalog_players": catalog.paid_catalog_players,
    "genre_price_report": catalog.genre_price_report,
    "approx_genre_median_price": catalog.approx_genre_median_price,
    "sale_features": features.sale_features,
    "effect_by_historical_low": features.effect_by_historical_low,
    "effect_by_year": features.effect_by_year,
    "effect_by_review_score": features.effect_by_review_score,
    "effect_by_price_band": features.effect_by_price_band,
    "effect_by_discount": features.effect_by_discount,
    "effect_by_genre": features.effect_by_genre,
    "popularity_by_price_band": features.popularity_by_price_band,
    "train_test_assignment": features.train_test_assignment,
    "scaled_sale_features": features.scaled_sale_features,
    "sale_effect_linear_model": effect_models.sale_effect_linear_model,
    "sale_effect_forest_model": effect_models.sale_effect_forest_model,
    "sale_effect_coefficients": effect_models.sale_effect_coefficients,
    "predicted_sale_effects": effect_models.predicted_sale_effects,
    "record_low_adjusted_effect": effect_models.record_low_adjusted_effect,
    "price_standing": prices.price_standing,
    "whole_sales": sales.whole_sales,
    "sale_revenue": sales.sale_revenue,
    "sale_review_curve": sales.sale_review_curve,
    "player_cohort_table": players.player_cohort_table,
    "games_per_release_year": players.games_per_release_year,
    "cohort_profile": players.cohort_profile,
    "cohort_box_stats": players.cohort_box_stats,
    "approx_cohort_quartiles": players.approx_cohort_quartiles,
    "player_linear_by_cohort": players.player_linear_by_cohort,
    "player_multi_linear_by_cohort": players.player_multi_linear_by_cohort,
    "player_tree_by_cohort": players.player_tree_by_cohort,
    "player_forest_by_cohort": players.player_forest_by_cohort,
    "player_model_report": players.player_model_report,
    "top_player_predictions": players.top_player_predictions,
    "top_player_multi_predictions": players.top_player_multi_predictions,
    "estimated_player_counts": players.estimated_player_counts,
    "review_totals_cross_check": players.review_totals_cross_check,
    "catalog_extraction": pages.catalog_extraction,
    "price_log_extraction": pages.price_log_extraction,
    "sale_log_extraction": pages.sale_log_extraction,
    "page_app_ids": pages.page_app_ids,
    "catalog_recrawl_diff": pages.catalog_recrawl_diff,
    "sale_lift_vs_store": sales.sale_lift_vs_store,
    "named_sale_report": sales.named_sale_report,
    "duplicate_pages": pages.duplicate_pages,
    "table_shapes": profiling.table_shapes,
    "null_audit": profiling.null_audit,
    "pending_review_fetches": profiling.pending_review_fetches,
    "pending_detail_fetches": profiling.pending_detail_fetches,
    "missing_price_histories": profiling.missing_price_histories,
    "reconcile_review_coverage": profiling.reconcile_review_coverage,
    "review_requests_2018": profiling.review_requests_2018,
    "review_current_state": streams.review_current_state,
    "price_history_merge": streams.price_history_merge,
    "price_change_stream": streams.price_change_stream,
    "review_totals_stream": streams.review_totals_stream,
}

EXPORTS = {
    "price_change_extraction": prices.write_price_change_files,
    "review_totals_at_changes": reviews.write_changes_with_reviews,
    "change_timeline": episodes.write_change_timeline,
    "sale_episodes": episodes.write_sale_episodes,
    "daily_sale_episodes": episodes.write_daily_sale_episodes,
    "app_tag_extraction": tags.write_app_tags,
    "genre_dictionary": tags.write_dictionaries,
    "category_dictionary": tags.write_dictionaries,
    "release_year_extraction": tags.write_release_years,
    "review_snapshot_2018": tags.write_review_snapshot,
    "clean_player_counts": catalog.write_clean_player_counts,
    "paid_catalog_players": catalog.write_paid_catalog_players,
    "genre_price_report": catalog.write_genre_price_report,
    "sale_features": features.write_sale_features,
    "sale_effect_linear_model": effect_models.write_sale_effect_linear_models,
    "sale_effect_forest_model": effect_models.write_sale_effect_forest_models,
    "catalog_extraction": pages.write_catalog,
    "price_log_extraction": pages.write_price_logs,
    "sale_log_extraction": pages.write_sale_logs,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="salelift")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    for name in ("run", "export"):
        p = sub.add_parser(name)
        p.add_argument("job")
        p.add_argument("--data", required=True, help="folder holding the input tables")
        p.add_argument("--out", required=True, help="output folder")
        p.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from spark-submit")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in JOBS:
            print(name + ("  (export)" if name in EXPORTS else ""))
        return
    spark = build_session(args.master, app_name=f"salelift-{args.job}")
    if args.command == "run":
        JOBS[args.job](spark, args.data).write.mode("overwrite").parquet(args.out)
    else:
        EXPORTS[args.job](spark, args.data, args.out)


if __name__ == "__main__":
    main()
