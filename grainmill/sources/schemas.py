"""Explicit schemas for the input tables. Schema inference is never used."""

from grainmill.layout import GRAINS

_FEATURES = ", ".join(f"{name} double" for name in GRAINS.features)

SCHEMAS = {
    "grains": f"grain_id bigint, {_FEATURES}, variety string",
    "delivery_lines": "delivery_id bigint, file_kind string, line_no bigint, line_text string",
    "model_bundles": """
        bundle_id bigint, model_family string, classes array<string>, feature_names array<string>,
        means array<double>, scales array<double>, weights array<double>, intercept double,
        fallback_rows array<array<double>>""",
    "scoring_requests": """
        request_id bigint, received_at timestamp_ntz, job string, instance string,
        bundle_id bigint, body string""",
    "serving_log": """
        call_id bigint, finished_at timestamp_ntz, logged_at timestamp_ntz, job string,
        instance string, http_status int, n_rows int, latency_s double, last_probability double""",
    "scrape_pages": """
        scrape_id bigint, scraped_at timestamp_ntz, job string, instance string,
        http_status int, body string""",
    "metric_samples": """
        job string, instance string, metric string, label_set map<string,string>,
        ts timestamp_ntz, ingested_at timestamp_ntz, sample_value double""",
    "scrape_targets": "target_id bigint, job string, instance string, valid_from timestamp_ntz, valid_to timestamp_ntz",
    "webhook_posts": "post_id bigint, received_at timestamp_ntz, body string",
    "holdout_scores": """
        run_id string, example_id bigint, actual string, predicted string, probability double""",
    "run_log": """
        entry_id bigint, run_id string, experiment string, model_name string, entry_kind string,
        entry_key string, text_value string, number_value double, logged_at timestamp_ntz""",
    "trials": """
        study_id bigint, trial_no int, model_family string, params map<string,string>,
        cv_accuracy double, trial_state string""",
    "registry_events": """
        event_id bigint, model_name string, model_version bigint, stage string, run_id string,
        bundle_id bigint, event_at timestamp_ntz""",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    # Order line items, read as a feature table with no primary key: four features followed by the label.
    "lineitem": """
        l_quantity double, l_extendedprice double, l_discount double, l_tax double,
        l_returnflag string""",
}

# Schema of the CSV table assembled from the deliveries.
ASSEMBLED_SCHEMA = f"delivery_id bigint, row_no bigint, {_FEATURES}, variety string"
ASSEMBLED_KEYS = ("delivery_id", "row_no")
