"""Currency conversion and inflation adjustment of fines.

Amounts are first converted to *nominal reais*, using the currency's statutory rate or, for fiscal
units, the unit's value in that month. A monthly price index then converts them to *constant reais*
of a base month. Nothing is estimated from the fines themselves, so real trends are preserved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    last,
    lead,
    least,
    lit,
    sequence,
    struct,
    trim,
    try_divide,
    upper,
    when,
    year,
)

from vinculo.functions.currency import (
    CURRENCIES,
    FISCAL_UNIT,
    Currency,
    resolve_currency_code,
    normalize_currency_label,
    is_in_force,
    to_nominal_reais,
)
from vinculo.functions.numbers import finite_or_null, is_finite, total
from vinculo.operators.columns import with_column_once
from vinculo.operators.dedup import keep_first
from vinculo.operators.joins import salted_join
from vinculo.plans.hierarchy import with_hierarchy
from vinculo.plans.registry import link_notices
from vinculo.runtime.scratch import materialize

PAID_STATUS = "Quitado"


def convert_to_constant_reais(
    fines: DataFrame,
    rates: DataFrame | None = None,
    price_index: DataFrame | None = None,
    base_month: int | None = None,
) -> DataFrame:
    """Add ``currency``, ``nominal_reais``, ``factor``, ``constant_reais`` and ``method``.

    ``rates`` defaults to the historical rates. Each row uses its currency's latest rate as of the
    notice date; rows without a currency use the latest rate of any currency. ``base_month`` is
    ``yyyymm`` and defaults to the last month with a price level. Months without a positive value
    are forward-filled, with no limit on the gap.

    ``method`` is ``price_index``, or ``inflation_not_removed`` if no index is given. For rows that
    cannot be converted it holds the reason: ``no_amount``, ``no_date``, ``unknown_currency``
    (on the notice date) or ``no_price_level``.
    """
    currencies = _collect_currencies(rates)
    label = normalize_currency_label("moeda")
    with_currency = with_column_once(
        fines, "currency", resolve_currency_code(label, "data_auto", currencies)
    )
    has_rate = is_in_force("currency", "data_auto", currencies) & ~label.eqNullSafe(
        FISCAL_UNIT
    )
    with_month = with_currency.withColumns(
        {
            "currency": when(has_rate, col("currency")).otherwise(label),
            "year_month": (year("data_auto") * 100 + F.month("data_auto")).cast(
                "bigint"
            ),
        }
    )
    if price_index is None:
        conversion_method = "inflation_not_removed"
        null_columns = {
            "unit": lit(None).cast("double"),
            "base_month": lit(None).cast("bigint"),
        }
        with_inflation = with_month.withColumns({"inflation": lit(1.0), **null_columns})
    else:
        conversion_method = "price_index"
        with_inflation = _with_price_index(with_month, price_index, base_month)

    is_fiscal_unit = col("currency") == FISCAL_UNIT
    amount = finite_or_null("valor_auto")
    statutory_rate = to_nominal_reais(lit(1.0), "currency", currencies)
    nominal_rate = when(is_fiscal_unit, col("unit")).otherwise(statutory_rate)
    factor = nominal_rate * col("inflation")
    method = (
        when(amount.isNull(), "no_amount")
        .when(factor.isNotNull(), conversion_method)
        .when(col("data_auto").isNull(), "no_date")
        .when(is_fiscal_unit | statutory_rate.isNotNull(), "no_price_level")
        .otherwise("unknown_currency")
    )
    result_columns = {
        "nominal_reais": amount * nominal_rate,
        "factor": factor,
        "constant_reais": amount * factor,
    }
    return with_inflation.withColumns({**result_columns, "method": method}).drop(
        "unit", "inflation"
    )


def summarize_conversion_factors(converted: DataFrame) -> DataFrame:
    """Count fines by currency, month and the factor applied by ``convert_to_constant_reais``."""
    return (
        converted.filter(is_finite("valor_auto"))
        .groupBy("currency", "year_month", "base_month", "factor", "method")
        .agg(count("*").alias("n_fines"))
    )


def summarize_collection_by_section(
    converted: DataFrame, companies: DataFrame, hierarchy: DataFrame
) -> DataFrame:
    """Aggregate positive fines imposed and paid, in constant reais, by year and CNAE section."""
    amount = col("constant_reais")
    is_fine = amount > 0
    is_paid = is_fine & (col("situacao_debito") == PAID_STATUS)
    is_unconverted = is_finite("valor_auto") & (col("valor_auto") > 0) & amount.isNull()
    return (
        with_hierarchy(link_notices(converted, companies), hierarchy)
        .groupBy("ano", col("cod_secao").alias("cnae_section_code"))
        .agg(
            count("*").alias("n_notices"),
            count_if(is_fine).alias("n_fines"),
            count_if(is_unconverted).alias("n_unconverted"),
            count_if(is_paid).alias("n_paid"),
            total(amount, is_fine).alias("imposed_reais"),
            total(amount, is_paid).alias("paid_reais"),
        )
        .withColumn("prop_paid", try_divide("paid_reais", "imposed_reais"))
    )


def _collect_currencies(rates: DataFrame | None) -> tuple[Currency, ...]:
    """Collect one ``Currency`` per currency reform, identified by its label and start date.

    There are only a few reforms, so collecting them to the driver is safe.
    """
    if rates is None:
        return CURRENCIES
    valid_rates = rates.withColumn("moeda", upper(trim("moeda"))).filter(
        _is_positive_finite("units_per_real")
    )
    reforms = keep_first(
        valid_rates.dropna(), ["moeda", "valid_from"], "src_order"
    ).collect()
    currencies = (
        Currency(
            f"{row.moeda} {row.valid_from}",
            row.moeda,
            row.valid_from,
            row.units_per_real,
        )
        for row in sorted(reforms, key=lambda row: (row.valid_from, -row.src_order))
    )
    return tuple(currencies)


def _with_price_index(
    fines: DataFrame, price_index: DataFrame, base_month: int | None
) -> DataFrame:
    """Add ``base_month``, plus each month's fiscal ``unit`` value and ``inflation`` to the base."""
    month = col("year_month")
    has_level = _is_positive_finite("price_level")
    is_base = has_level & (month == base_month) if base_month else has_level
    latest_base = F.max(when(is_base, struct(month, "price_level")))
    base_row, last_month = price_index.agg(latest_base, F.max(month)).first()
    if base_row is None and base_month:
        raise ValueError(
            f"the price index has no level for the base month {base_month}"
        )

    # An unpartitioned window is safe here: its size is bounded by the number of months.
    month_window = Window.orderBy("year_month")
    price_level, unit_value = (
        last(when(_is_positive_finite(name), col(name)), ignorenulls=True).over(
            month_window
        )
        for name in ("price_level", "fiscal_unit_reais")
    )
    month_ranges = price_index.select(
        greatest(month, lit(0)).alias("since"),
        least(coalesce(lead(month).over(month_window) - 1, month), lit(999912)).alias(
            "until"
        ),
        (lit(base_row and base_row.price_level) / price_level).alias("inflation"),
        unit_value.alias("unit"),
    )
    monthly_prices = materialize(
        month_ranges.filter(col("since") <= col("until"))
        .select(
            explode(sequence("since", "until")).alias("_month"), "inflation", "unit"
        )
        .filter((col("_month") % 100).between(1, 12) | (col("_month") == last_month))
    )
    keyed = fines.withColumn(
        "_month", when(month > last_month, last_month).otherwise(month)
    )
    return (
        salted_join(keyed, monthly_prices, ["_month"], spread_by="src_order")
        .withColumn("base_month", lit(base_row and base_row.year_month).cast("bigint"))
        .drop("_month")
    )


def _is_positive_finite(col_name: str) -> Column:
    return (col(col_name) > 0) & is_finite(col_name)
