"""Music-store sales analysis: agents, countries, genres and whole-album purchases.

Invoices and invoice lines may hold exact repeated rows; every analysis first
keeps one row per id (a shuffle on the id, with map-side de-duplication).
Aggregations run before joins wherever the grouping allows it: invoices are
summed per customer before they meet the customer table, so the joins move
per-customer rows rather than per-invoice rows.  Money is summed in exact
cents and rounded half away from zero with integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.numeric import floor_div, from_units, round_ratio, to_units


def unique_invoices(invoices: DataFrame) -> DataFrame:
    """One row per invoice_id (repeats are exact copies)."""
    return invoices.dropDuplicates(["invoice_id"])


def unique_lines(lines: DataFrame) -> DataFrame:
    """One row per invoice_line_id (repeats are exact copies)."""
    return lines.dropDuplicates(["invoice_line_id"])


def full_name(first="first_name", last="last_name"):
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def _agent_customers(staff: DataFrame, customers: DataFrame) -> DataFrame:
    """customer_id -> employee columns, for customers with a support agent."""
    agents = staff.select(
        F.col("employee_id"),
        full_name().alias("employee_name"),
        F.to_date("hire_date").alias("hire_date"),
    )
    links = customers.where(F.col("support_rep_id").isNotNull()).select(
        "customer_id", F.col("support_rep_id").alias("employee_id")
    )
    return links.join(agents, "employee_id")


def agent_totals(staff: DataFrame, customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per agent with at least one invoice: name, hire date, cents total, latest invoice date."""
    per_customer = unique_invoices(invoices).groupBy("customer_id").agg(
        F.sum(to_units("total")).alias("cents"),
        F.max(F.to_date("invoice_date")).alias("last_date"),
    )
    joined = per_customer.join(_agent_customers(staff, customers), "customer_id")
    return joined.groupBy("employee_id", "employee_name", "hire_date").agg(
        F.sum("cents").alias("cents"), F.max("last_date").alias("last_invoice_date")
    )


def agent_sales(staff: DataFrame, customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Total sales per agent rounded to 1 decimal, with full name and hire date."""
    t = agent_totals(staff, customers, invoices)
    return t.select(
        "employee_id",
        "employee_name",
        "hire_date",
        round_ratio("cents", F.lit(1), 1, num_digits=2).alias("total_sales"),
    )


def agent_last_sale(staff: DataFrame, customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Latest invoice date and unrounded all-time sales per agent."""
    t = agent_totals(staff, customers, invoices)
    return t.select(
        "employee_id", "employee_name", "last_invoice_date", from_units("cents").alias("total_sales")
    )


def agent_daily_sales(staff: DataFrame, customers: DataFrame, invoices: DataFrame, n: int = 10) -> DataFrame:
    """Sales per agent and invoice day; the first n rows by name, date, then id."""
    per_customer_day = (
        unique_invoices(invoices)
        .where(F.col("invoice_date").isNotNull())
        .groupBy("customer_id", F.to_date("invoice_date").alias("invoice_date"))
        .agg(F.sum(to_units("total")).alias("cents"))
    )
    joined = per_customer_day.join(_agent_customers(staff, customers), "customer_id")
    daily = joined.groupBy("employee_id", "employee_name", "hire_date", "invoice_date").agg(
        from_units(F.sum("cents")).alias("total_sales")
    )
    return daily.orderBy("employee_name", "invoice_date", "employee_id").limit(n)


def agent_sales_per_month(
    staff: DataFrame, customers: DataFrame, invoices: DataFrame, as_of: str = "2020-12-31"
) -> DataFrame:
    """Sales per month of tenure: months = days(hire -> as_of) / 365 * 12.

    period_months is truncated toward zero; sales_per_month is the unrounded
    total over the fractional months, rounded half away from zero to 2
    decimals, NULL when the tenure is 0 days.
    """
    t = agent_totals(staff, customers, invoices)
    days = F.datediff(F.to_date(F.lit(as_of)), F.col("hire_date")).cast("long")
    # total / (days * 12 / 365) == total_cents * 365 / (days * 12), in cents
    return t.select(
        "employee_id",
        "employee_name",
        (days * 12 / 365).cast("int").alias("period_months"),
        round_ratio(F.col("cents") * 365, days * 12, 2, num_digits=2).alias("sales_per_month"),
    )


def country_sales_total(customers: DataFrame, invoices: DataFrame, country: str = "USA") -> DataFrame:
    """One row: the unrounded sum of invoice totals of customers living in ``country``."""
    local = customers.where(F.col("country") == F.lit(country)).select("customer_id")
    joined = unique_invoices(invoices).join(local, "customer_id")
    return joined.agg(from_units(F.sum(to_units("total"))).alias("tot_sum"))


def country_totals(customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per stored country: customers with an invoice, invoices and exact cents."""
    per_customer = unique_invoices(invoices).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(to_units("total")).alias("cents")
    )
    joined = per_customer.join(customers.select("customer_id", "country"), "customer_id")
    return joined.groupBy("country").agg(
        F.count(F.lit(1)).alias("num_of_customers"),
        F.sum("orders").alias("num_of_orders"),
        F.sum("cents").alias("cents"),
    )


def country_metrics(customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Customers, orders, sales, sales per customer and per order, by country, at 1 decimal."""
    t = country_totals(customers, invoices)
    return t.select(
        "country",
        "num_of_customers",
        round_ratio("cents", F.lit(1), 1, num_digits=2).alias("total_sales"),
        round_ratio("cents", "num_of_customers", 1, num_digits=2).alias("sales_per_customer"),
        "num_of_orders",
        round_ratio("cents", "num_of_orders", 1, num_digits=2).alias("avg_order_sum"),
    )


def country_others_regroup(metrics: DataFrame, min_customers: int = 2, label: str = "Others") -> DataFrame:
    """Merge countries with fewer than ``min_customers`` customers into ``label``.

    Sums the already rounded totals, recomputes the ratios at 1 decimal, and
    numbers the rows by customers (descending, ties by country with NULL
    first) with the merged row last.  The input is one row per country, so the
    final ordering window runs over a bounded table.
    """
    grouped = metrics.select(
        F.when(F.col("num_of_customers") < min_customers, F.lit(label))
        .otherwise(F.col("country"))
        .alias("country"),
        "num_of_customers",
        "num_of_orders",
        to_units("total_sales", 1).alias("tenths"),
    ).groupBy("country").agg(
        F.sum("num_of_customers").alias("num_of_customers"),
        F.sum("num_of_orders").alias("num_of_orders"),
        F.sum("tenths").alias("tenths"),
    )
    order = Window.orderBy(
        F.coalesce(F.col("country") == F.lit(label), F.lit(False)).asc(),
        F.col("num_of_customers").desc(),
        F.col("country").asc_nulls_first(),
    )
    return grouped.select(
        "country",
        "num_of_customers",
        round_ratio("tenths", F.lit(1), 1, num_digits=1).alias("total_sales"),
        round_ratio("tenths", "num_of_customers", 1, num_digits=1).alias("sales_per_customer"),
        round_ratio("tenths", "num_of_orders", 1, num_digits=1).alias("avg_order_sum"),
        F.row_number().over(order).cast("int").alias("position"),
    )


def genre_sales(
    customers: DataFrame, invoices: DataFrame, lines: DataFrame, tracks: DataFrame, country: str = "USA"
) -> DataFrame:
    """Per genre: summed line unit prices for one customer country, truncated to an integer."""
    local = customers.where(F.col("country") == F.lit(country)).select("customer_id")
    local_invoices = unique_invoices(invoices).select("invoice_id", "customer_id").join(local, "customer_id")
    sold = (
        unique_lines(lines)
        .select("invoice_id", "track_id", "unit_price")
        .join(local_invoices.select("invoice_id"), "invoice_id")
        .join(tracks.where(F.col("genre_id").isNotNull()).select("track_id", "genre_name"), "track_id")
    )
    agg = sold.groupBy("genre_name").agg(F.sum(to_units("unit_price")).alias("cents"))
    whole = F.signum("cents").cast("long") * floor_div(F.abs("cents"), F.lit(100))
    return agg.select("genre_name", whole.alias("total_sold"))


def genre_sales_share(genres: DataFrame) -> DataFrame:
    """Each genre's whole-number percent (integer division) of the summed total, with '%'.

    ``genres`` is one row per genre, so the window for the grand total spans a
    bounded table.
    """
    total = F.sum("total_sold").over(Window.partitionBy())
    pct = floor_div(F.col("total_sold") * 100, total)
    return genres.select("genre_name", "total_sold", F.concat(pct.cast("string"), F.lit("%")).alias("share"))


def invoice_album_flags(lines: DataFrame, tracks: DataFrame) -> DataFrame:
    """Per invoice: its representative (smallest) album and whether it holds all that album's tracks.

    Containment is a count comparison rather than a set difference: distinct
    (invoice, track) pairs are counted per (invoice, album) and compared with
    the album's track count, so no invoice is ever expanded to its album.  An
    invoice whose tracks belong to no album has a null album and is no album purchase.
    """
    pairs = lines.select("invoice_id", "track_id").distinct()
    with_album = pairs.join(tracks.select("track_id", "album_id"), "track_id")
    per_album = with_album.groupBy("invoice_id", "album_id").agg(F.count(F.lit(1)).alias("held"))
    rep = per_album.groupBy("invoice_id").agg(
        F.min("album_id").alias("album_id"), F.min_by("held", "album_id").alias("held")
    )
    sizes = tracks.groupBy("album_id").agg(F.count(F.lit(1)).alias("size"))
    flagged = rep.join(sizes, "album_id", "left")
    return flagged.select(
        "invoice_id",
        "album_id",
        F.when(F.col("held") == F.col("size"), F.lit("yes")).otherwise(F.lit("no")).alias("album_purchase"),
    )


def album_purchase_share(flags: DataFrame) -> DataFrame:
    """Invoices per flag value and their share, rounded to 4 decimals, shown as 'NN.NN%'."""
    counts = flags.groupBy("album_purchase").agg(F.count(F.lit(1)).alias("num_of_purchases"))
    total = F.sum("num_of_purchases").over(Window.partitionBy())
    # share in basis points, rounded half away from zero: round(n / total, 4) * 10000
    bp = floor_div(F.col("num_of_purchases") * 20000 + total, total * 2)
    text = F.concat(
        floor_div(bp, F.lit(100)).cast("string"), F.lit("."), F.lpad(F.pmod(bp, F.lit(100)).cast("string"), 2, "0"), F.lit("%")
    )
    return counts.select("album_purchase", "num_of_purchases", text.alias("share"))


def album_title_year(tracks: DataFrame) -> DataFrame:
    """Split 'Title (yyyy)' by fixed offsets from the end, one row per album."""
    albums = tracks.groupBy("album_id").agg(F.min("album_title").alias("t"))
    n = F.char_length("t")
    title = F.when(n > 7, F.substr(F.col("t"), F.lit(1), n - 7)).otherwise(F.lit(""))
    year_text = F.when(n >= 5, F.substr(F.col("t"), n - 4, F.lit(4)))
    year = F.when(year_text.rlike("^[0-9]{4}$"), year_text.cast("int"))
    return albums.select("album_id", title.alias("title"), year.alias("year"))


def card_number_mask(customers: DataFrame) -> DataFrame:
    """First four characters, eight X, then characters from max(5, length - 3) on."""
    c = F.col("card_number")
    start = F.greatest(F.lit(5), F.char_length(c) - 3)
    masked = F.concat(F.substr(c, F.lit(1), F.lit(4)), F.lit("XXXXXXXX"), F.substr(c, start))
    return customers.select("customer_id", masked.alias("masked"))
