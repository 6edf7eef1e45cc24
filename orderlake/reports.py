"""Registry of the audits, reports and models that the CLI runs by name on a configured lake."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from orderlake.analytics import (
    baskets,
    customers,
    estimates,
    identity,
    products,
    sales,
    shipping,
)
from orderlake.config import LakeConfig, resolve_layer_path
from orderlake.intake import headers, records, repair
from orderlake.intake.landing import read_landed_files
from orderlake.intake.screening import filter_loadable_records
from orderlake.models import HOLDOUT_DAYS
from orderlake.models.category_recommendations import recommend_by_sub_category
from orderlake.models.clusters import recency_clusters
from orderlake.models.forecast import forecast_daily_orders
from orderlake.models.recommendations import recommend_products
from orderlake.models.repeat_purchase import repeat_purchase
from orderlake.models.ship_delay import ship_delay
from orderlake.models.sub_category import predict_sub_categories
from orderlake.plans.bronze import read_loaded_records
from orderlake.quality import (
    audits,
    checks,
    corrections,
    keys,
    loads,
    merge_preview,
    published,
    quarantine,
)
from orderlake.schema import ID_FIELDS
from orderlake.sources.deliveries import read_delivery
from orderlake.sources.scratch import materialize


@dataclass(frozen=True)
class Lake:
    """Report inputs, each read lazily when a report needs it."""

    spark: SparkSession
    config: LakeConfig

    def layer(self, name: str) -> DataFrame:
        """Read a stored layer by name."""
        return self.config.table(self.spark, name).read()

    @cached_property
    def lines(self) -> DataFrame:
        """The silver order lines."""
        return self.layer("silver")

    @cached_property
    def landed(self) -> tuple[DataFrame, DataFrame]:
        """The files and the unparsed records at the raw path."""
        return read_landed_files(
            self.spark, resolve_layer_path(self.config.paths, "raw")
        )

    @cached_property
    def delivery(self) -> DataFrame:
        """The parsed records at the raw path. All files must have the same header."""
        return read_delivery(
            self.spark, resolve_layer_path(self.config.paths, "raw"), self.config.csv
        )

    @cached_property
    def history(self) -> DataFrame:
        """Every record ever ingested into bronze, with its load timestamp."""
        return materialize(
            read_loaded_records(
                self.config.table(self.spark, "bronze"), self.config.csv
            )
        )

    @property
    def today(self) -> date:
        """The configured reference date."""
        return self.config.windows.reference_date

    @property
    def cutoff(self) -> date:
        """The training cutoff date. Models train on data before it."""
        return self.today - timedelta(days=HOLDOUT_DAYS)


REPORTS: dict[str, Callable[[Lake], DataFrame]] = {
    "file-shapes": lambda lake: headers.get_file_shapes(*lake.landed),
    "header-names": lambda lake: headers.check_header_names(lake.landed[0]),
    "file-admission": lambda lake: headers.validate_files(*lake.landed),
    "schema-drift": lambda lake: headers.detect_schema_drift(lake.landed[0]),
    "column-types": lambda lake: records.column_types(*lake.landed),
    "combined-files": lambda lake: records.combine_files(*lake.landed),
    "broken-records": lambda lake: records.with_error_reason(*lake.landed)
    .filter("reason IS NOT NULL")
    .drop("names"),
    "repaired-records": lambda lake: repair.repair_records(*lake.landed),
    "date-formats": lambda lake: audits.audit_date_parsing(lake.delivery),
    "quality-trend": lambda lake: loads.compute_quality_trend(lake.history),
    "late-arrivals": lambda lake: loads.count_late_arrivals(lake.history),
    "file-lineage": lambda lake: loads.build_file_lineage(lake.history),
    "version-history": lambda lake: loads.build_version_history(lake.history),
    "sales-restatements": lambda lake: loads.compute_monthly_sales_as_of_loads(
        lake.history
    ),
    "recovered-dates": lambda lake: corrections.recover_order_dates(lake.history),
    "merge-changes": lambda lake: merge_preview.build_change_feed(
        lake.layer("bronze"), filter_loadable_records(*lake.landed)
    ),
    "merge-impact": lambda lake: merge_preview.compute_partition_impact(
        lake.layer("bronze"), filter_loadable_records(*lake.landed)
    ),
    "bronze-quality": lambda lake: checks.bronze_report(lake.layer("bronze")),
    "amount-casts": lambda lake: audits.audit_amount_parsing(lake.layer("bronze")),
    "text-cleaning": lambda lake: audits.audit_text_cleaning(lake.layer("bronze")),
    "duplicate-keys": lambda lake: keys.find_duplicate_keys(lake.layer("bronze")),
    "reconciliation": lambda lake: keys.reconcile_layers(
        lake.layer("bronze"), lake.lines
    ),
    "control-totals": lambda lake: keys.compute_daily_control_totals(
        lake.layer("bronze"), lake.lines
    ),
    "invalid-lines": lambda lake: quarantine.with_failure_reasons(lake.lines).filter(
        "reasons != ''"
    ),
    "silver-quality": lambda lake: checks.silver_report(lake.lines),
    "key-gaps": lambda lake: keys.find_key_gaps(lake.lines),
    "order-conflicts": lambda lake: keys.find_order_conflicts(lake.lines),
    "amount-outliers": lambda lake: audits.find_amount_outliers(lake.lines),
    "spelling-variants": lambda lake: corrections.find_spelling_variants(lake.lines),
    "postal-codes": lambda lake: corrections.suggest_postal_code_repairs(lake.lines),
    "gold-consistency": lambda lake: published.build_consistency_report(
        lake.lines,
        lake.layer("gold_sales"),
        lake.layer("gold_customers"),
        lake.config.windows,
    ),
    "future-orders": lambda lake: published.count_future_orders(
        lake.lines, lake.config.windows
    ),
    "customer-master": lambda lake: customers.build_master_records(lake.lines),
    "customer-history": lambda lake: customers.build_attribute_history(lake.lines),
    "name-splits": lambda lake: customers.split_names(lake.lines),
    "rolling-orders": lambda lake: customers.compute_rolling_orders(
        lake.lines, lake.config.windows.days
    ),
    "market-recency": lambda lake: customers.compute_market_recency(
        lake.lines, lake.config.windows
    ),
    "rfm-scores": lambda lake: customers.compute_rfm_scores(lake.lines, lake.today),
    "cohorts": lambda lake: customers.compute_cohort_retention(lake.lines),
    "revenue-concentration": lambda lake: customers.compute_revenue_concentration(
        lake.lines
    ),
    "identity-clusters": lambda lake: identity.build_identity_clusters(lake.lines),
    "probable-duplicates": lambda lake: identity.find_probable_duplicates(lake.lines),
    "product-master": lambda lake: products.build_catalogue(lake.lines),
    "order-totals": lambda lake: sales.compute_order_totals(lake.lines),
    "calendar-rollup": lambda lake: sales.build_calendar_rollup(lake.lines),
    "monthly-growth": lambda lake: sales.compute_monthly_growth(lake.lines),
    "top-products": lambda lake: sales.get_top_products(
        lake.lines, reference_date=lake.today
    ),
    "volume-anomalies": lambda lake: sales.detect_volume_anomalies(
        lake.lines, lake.today
    ),
    "lead-times": lambda lake: shipping.compute_lead_times(lake.lines),
    "backlog": lambda lake: shipping.compute_backlog(lake.lines),
    "product-pairs": lambda lake: baskets.compute_pair_affinity(lake.lines),
    "product-rank": lambda lake: baskets.compute_copurchase_pagerank(lake.lines),
    "frequent-sets": lambda lake: baskets.find_frequent_itemsets(lake.lines),
    "cardinality": lambda lake: estimates.column_cardinality(lake.lines),
    "sales-quantiles": lambda lake: estimates.sales_quantiles(lake.lines),
    "hot-keys": lambda lake: estimates.hot_keys(lake.lines, (*ID_FIELDS, "city")),
    "customer-clusters": lambda lake: recency_clusters(
        lake.lines, windows=lake.config.windows
    ),
    "repeat-purchase": lambda lake: repeat_purchase(
        lake.lines, lake.cutoff, lake.today
    ),
    "ship-delay": lambda lake: ship_delay(lake.lines, lake.cutoff),
    "sub-categories": lambda lake: predict_sub_categories(lake.lines, lake.cutoff),
    "order-forecast": lambda lake: forecast_daily_orders(lake.lines, lake.today),
    "recommendations": lambda lake: recommend_products(lake.lines, lake.cutoff),
    "category-recommendations": lambda lake: recommend_by_sub_category(
        lake.lines, lake.cutoff
    ),
}
