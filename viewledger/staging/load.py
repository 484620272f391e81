"""Full refresh of the staging table."""

import logging
from datetime import date

from viewledger.schemas import STAGING
from viewledger.sources.raw_archive import RawArchive
from viewledger.sources.store import Store

logger = logging.getLogger(__name__)


def refresh_staging(archive: RawArchive, warehouse: Store, run_date: date) -> int:
    """Overwrite staging with the raw records for `run_date` and return the row count.

    Staging is unchanged if the date has no file (`RawDateNotFound`) or a record has no ID (`ConstraintViolation`).
    """
    row_count = warehouse.write(STAGING, archive.read(run_date)).row_count
    logger.info("staged %d rows of %s", row_count, run_date)
    return row_count
