"""Reports on silver order lines: customers, sales, shipping, baskets, and approximations of expensive exact counts.

Window functions run only on rows pre-aggregated by day or month, so window partition size is bounded by the date
range regardless of skew in customer, product or country.
"""
