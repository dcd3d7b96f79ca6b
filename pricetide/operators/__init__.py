"""DataFrame-to-DataFrame transformations.

The operators share three schemas:

observations  `seq, price_date, product, price`: raw rows in ingestion order. A date and product
              can have any number of duplicates, and the price is not validated.
prices        `price_date, product, cents`: one row per date and product. `cents` is 0 when the
              shop showed no price and null when no valid price was parsed.
pairs         `start_date, end_date, product, start_cents, end_cents`: a product that is priced
              on both the start and end date of a period.

Observations are aggregated by product but never partitioned by it, because a single hot key can
account for most rows. Prices have at most one row per product and calendar day, so windows
partitioned by product are safe from skew. Tables with one row per day are also bounded by the
date range, and are the only ones that are broadcast or collected without a size check.
"""
