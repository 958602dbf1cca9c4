"""Brazilian currencies and their statutory conversion rates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import create_map, lit, trim, try_element_at, upper, when

from vinculo.functions.text import as_column, empty_to_null


class Currency(NamedTuple):
    code: str
    name: str
    introduced: date
    units_per_real: float


# Legal tender since 1970, by ISO 4217 code. The name Cruzeiro was used twice.
CURRENCIES = (
    Currency("BRB", "Cruzeiro", date(1970, 5, 15), 2_750_000_000_000.0),
    Currency("BRC", "Cruzado", date(1986, 2, 28), 2_750_000_000.0),
    Currency("BRN", "Cruzado Novo", date(1989, 1, 16), 2_750_000.0),
    Currency("BRE", "Cruzeiro", date(1990, 3, 16), 2_750_000.0),
    Currency("BRR", "Cruzeiro Real", date(1993, 8, 1), 2_750.0),
    Currency("BRL", "Real", date(1994, 7, 1), 1.0),
)

# Label for fines denominated in an indexed unit of account, whose value changes monthly.
FISCAL_UNIT = "UNIDADE FISCAL"


def normalize_currency_label(name: Column | str) -> Column:
    """Trim and uppercase a currency name; null if it is missing or blank."""
    return empty_to_null(upper(trim(name)))


def resolve_currency_code(
    label: Column | str,
    as_of_date: Column | str,
    currencies: Sequence[Currency] = CURRENCIES,
) -> Column:
    """Resolve a normalized label to its currency code; ``currencies`` must be chronological.

    A null label resolves to the legal tender on ``as_of_date``, and a reused name to the later
    currency once introduced; both give null if the date is null. Other units keep their label.
    """
    label = as_column(label)
    as_of_date = as_column(as_of_date)
    code = label
    for currency in currencies:
        same_name_currencies = [
            other for other in currencies if other.name == currency.name
        ]
        is_introduced = as_of_date >= currency.introduced
        matches_label = label == currency.name.upper()
        if len(same_name_currencies) > 1:
            matches_label &= (
                as_of_date.isNotNull()
                if currency == same_name_currencies[0]
                else is_introduced
            )
        code = when(
            matches_label | (label.isNull() & is_introduced), currency.code
        ).otherwise(code)
    return code


def to_nominal_reais(
    amount: Column | str,
    code: Column | str,
    currencies: Sequence[Currency] = CURRENCIES,
) -> Column:
    """Convert to reais at statutory rates, not adjusted for inflation; null for unknown units."""
    rates = create_map(
        *(lit(x) for c in currencies for x in (c.code, c.units_per_real))
    )
    return as_column(amount) / try_element_at(
        rates.cast("map<string,double>"), as_column(code)
    )


def is_in_force(
    code: Column | str,
    as_of_date: Column | str,
    currencies: Sequence[Currency] = CURRENCIES,
) -> Column:
    """Check whether a currency was introduced by a date; null for unknown units or a null date."""
    start_dates = create_map(
        *(lit(x) for c in currencies for x in (c.code, c.introduced))
    )
    return as_column(as_of_date) >= try_element_at(
        start_dates.cast("map<string,date>"), as_column(code)
    )
