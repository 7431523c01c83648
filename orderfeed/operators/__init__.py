"""DataFrame -> DataFrame operators: catalog, file rules, lines, orders, reports."""
