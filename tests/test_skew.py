"""A PO number holding a third of all lines is assembled correctly (made-up lines)."""

from orderfeed.plans import order_jobs as OJ

from .builders import config_rows, line, write_tables


def test_hot_po_number(spark, tmp_path):
    base = dict(customer_first_name="ann", address_1="1 Main St", city="Reno", country="US", state="CA",
                zip="89501", purchase_order_date="2026-05-01")
    rows = []
    for i in range(1, 3001):
        rows.append(line("acme", "hot.csv", i, purchase_order_number="PO-HOT", sku=f"S{i % 50}", quantity=str(i),
                         **base))
    for i in range(1, 6001):
        rows.append(line("borealis", "cold.csv", i, purchase_order_number=f"PO-{i // 3}", sku="A", quantity="1",
                         **base))
    t = config_rows()
    t["staged_lines"] = rows
    tables = write_tables(spark, t, str(tmp_path / "tables"))
    nested = {r.purchase_order_number: r for r in OJ.nested_orders(spark, tables).collect()}
    hot = nested["PO-HOT"].items
    assert len(hot) == 50
    assert all(hot[f"S{k}"] == max(i for i in range(1, 3001) if i % 50 == k) for k in range(50))
    assert nested["PO-HOT"].dropshipper_id == 1
    assert len(nested) == 1 + len({i // 3 for i in range(1, 6001)})
