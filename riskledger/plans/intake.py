"""Run data quality checks on a batch of transfers before downstream processing."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from riskledger.operators.quality import count_transfer_defects, quarantine_rejected
from riskledger.sources.editions import Editions
from riskledger.sources.files import HadoopFileSystem

log = logging.getLogger(__name__)

REPORT_FILE = "defects.json"


def run_intake_job(transfers: DataFrame, output_dir: str) -> dict[str, int]:
    """Publish the accepted rows, quarantined rows and a report of failure counts per check; return the report."""
    spark = transfers.sparkSession
    checks = count_transfer_defects(transfers).collect()
    report = {"total_rows": checks[0].total_rows} | {
        check.check_name: check.failed_rows for check in checks
    }
    with Editions(spark, output_dir).publishing() as version_dir:
        quarantine_rejected(transfers, version_dir)
        HadoopFileSystem(spark).write_json(f"{version_dir}/{REPORT_FILE}", report)
    log.info(
        "%d of %d transfers are quarantined in %s",
        report["rejected"],
        report["total_rows"],
        version_dir,
    )
    return report
