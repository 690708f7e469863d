"""Rewrite sheets and log each changed row exactly once, even across retries."""

from pyspark.sql import DataFrame

from tillbook.sources.schemas import Sheet
from tillbook.sources.shop import Shop, require_no_pending_close


class AuditLog:
    """A write-ahead audit log for sheet rewrites.

    Both writes are labelled with the number of completed rewrites of the sheet for this log. If a
    run fails between them, the count is unchanged, so the next run overwrites its entries.
    """

    def __init__(self, shop: Shop, name: str):
        self._shop = shop
        self._table = shop.warehouse.table(name)

    def rewrite(
        self, sheet: Sheet, df: DataFrame, entries: DataFrame, changed: bool
    ) -> None:
        """Log ``entries`` and write ``df`` if ``changed`` or the last rewrite was interrupted."""
        prefix = f"{self._table.name}.{sheet.name}."
        labels = self._shop.warehouse.table(sheet.name).labels()
        label = f"{prefix}{sum(label.startswith(prefix) for label in labels)}"
        if changed or label in self._table.labels():
            require_no_pending_close(self._shop.warehouse)
            self._table.append(entries, label)
            self._shop.rewrite(sheet, df, label)
