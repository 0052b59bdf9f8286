"""Directory layout for job outputs."""

from staplestat.sources.files import join


class OutputLayout:
    """Paths under an output root directory. Jobs that share a root read each other's outputs."""

    def __init__(self, root: str):
        self.raw = join(root, "raw_prices")
        self.manifest = join(root, "manifest")
        self.load_history = join(root, "load_history")
        self.loaded_archives = join(root, "loaded_archives")
        self.source_catalog = join(root, "source_catalog")
        self.source_metadata = join(root, "source_metadata")
        self.dataset_actions = join(root, "dataset_actions")
        self.revision_time = join(root, "revision_time.txt")
        self.price_changes = join(root, "price_changes")
        self.long = join(root, "long_prices")
        self.wide = join(root, "wide_prices")
        self.quality_report = join(root, "quality_report.json")
        self.warehouse = join(root, "warehouse")

        self.results = join(root, "results.json")
        self.posthoc = join(root, "posthoc")
        self.coefficients = join(root, "coefficients")
        self.brief_table = join(root, "brief_extremes")
        self.overview = join(root, "dashboard", "overview")
        self.overview_by_state = join(root, "dashboard", "overview_by_state")
        self.exports = join(root, "dashboard", "exports")
        self.explored = join(root, "dashboard", "explore")
        self.single_selections = join(root, "dashboard", "selections")

        self.panel_by_series = join(root, "series", "panel")
        self.wholesale_changes = join(root, "series", "wholesale_changes")
        self.retail_changes = join(root, "series", "retail_changes")
        self.reporting_gaps = join(root, "series", "reporting_gaps")

        self.failure_report = join(root, "failure_report")
        self.bad_archives = join(root, "quarantine", "archives")
        self.rejected_records = join(root, "quarantine", "records")
        self.invalid_raw_rows = join(root, "quarantine", "raw_rows")
        self.unusable_reports = join(root, "quarantine", "reports")
        self.unusable_streamed_reports = join(root, "quarantine", "streamed_reports")

        self.raw_totals = join(root, "raw_totals")
        self.raw_totals_by_batch = join(root, "raw_totals_by_batch")
        self.live_panel = join(root, "live_panel")
        self.latest_changes = join(root, "latest_changes")
        self.wholesale_history = join(root, "wholesale_history")
        self.feed_quality = join(root, "feed_quality")
        self.outlier_alerts = join(root, "outlier_alerts")
        self.job_status = join(root, "job_status")

        self.run_log = join(root, "run_log")
        self.lineage_nodes = join(root, "lineage", "nodes")
        self.lineage_edges = join(root, "lineage", "edges")
        self.stage_stamps = join(root, "stage_stamps")
