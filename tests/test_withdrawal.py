import datetime as dt

from helpers import catalog_frame, rows_of, scan_row, scans_frame
from scanpanel import jobs
from scanpanel.plans import market
from scanpanel.plans.panel import CURRENT_COLUMNS, current_panel, servings_panel
from scanpanel.plans.store import PanelStore, merge_delivery


def test_a_withdrawn_delivery_leaves_no_trace_and_can_come_back(spark, scratch):
    day = lambda y, m, d: dt.datetime(y, m, d)
    rows = [
        scan_row(month=1, loaded_at=day(2017, 2, 5)), scan_row(month=1, loaded_at=day(2019, 6, 1), quant_mon=9.0),  # restated by the faulty delivery
        scan_row(month=2, loaded_at=day(2019, 6, 30)),  # the only row of its month
        scan_row(month=3, loaded_at=day(2019, 6, 5)), scan_row(month=3, loaded_at=day(2019, 7, 1), quant_mon=8.0),  # replaced since
        scan_row(month=4, loaded_at=day(2017, 5, 5), quant_mon=-1.0), scan_row(month=4, loaded_at=day(2019, 6, 5)),  # only a bad row remains
        scan_row(month=4, store=2, loaded_at=day(2017, 5, 5)),
    ]
    source, root = f"{scratch}/source", f"{scratch}/root"
    scans, catalog = scans_frame(spark, rows), catalog_frame(spark)
    scans.write.parquet(f"{source}/cereal_scans.parquet")
    catalog.write.parquet(f"{source}/product_catalog.parquet")
    faulty = (scans.loaded_at >= day(2019, 6, 1)) & (scans.loaded_at < day(2019, 7, 1))
    left, everything = (current_panel(s, catalog) for s in (scans.where(~faulty), scans))
    store = PanelStore(spark, root)
    for _ in range(2):
        assert rows_of(jobs.withdraw_delivery(spark, source, root=root)) == rows_of(left.select(*CURRENT_COLUMNS))
        assert rows_of(jobs.stored_share_report(spark, root)) == rows_of(market.manufacturer_revenue_share(servings_panel(left)))
    numbers = store.snapshot()[0]
    assert numbers == 1  # one load and one withdrawal; the second one wrote nothing
    merge_delivery(store, scans.where(faulty), catalog, "again")
    assert rows_of(store.panel().select(*CURRENT_COLUMNS)) == rows_of(everything.select(*CURRENT_COLUMNS))
