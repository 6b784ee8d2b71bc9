from shoplake.__main__ import jobs


def test_cli_lists_every_job_with_source_dir_signature():
    found = jobs()
    for name in ["curate_sales_order", "sales_order_summary", "stream_order_changes", "ingest_order_feed",
                 "generate_order_feed", "rule_failures"]:
        assert name in found
    assert "run_curation" not in found
