"""Exact line amounts.  Decimal arithmetic only; never floating point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.text import ColumnOrName, _col


def line_amount(quantity: ColumnOrName, unit_price: ColumnOrName) -> Column:
    """Net sales of a line: quantity times unit price, 4 places (decimal(30,4))."""
    return F.round(_col(quantity) * _col(unit_price), 4)


def line_tax(tax_amount: ColumnOrName) -> Column:
    """Tax of the whole line (an amount, not a rate), 4 places (decimal(19,4))."""
    return F.round(_col(tax_amount), 4)


def line_total(
    quantity: ColumnOrName, unit_price: ColumnOrName, tax_amount: ColumnOrName
) -> Column:
    """Net sales plus line tax, 4 places (decimal(31,4)); null if any input is."""
    return F.round(_col(quantity) * _col(unit_price) + _col(tax_amount), 4)
