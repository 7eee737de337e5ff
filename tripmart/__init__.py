"""tripmart: a Spark-native bike-share trip warehouse.

Raw trip rows become a star schema (time, rider, bike and station
dimensions with surrogate keys, and a trip fact), loaded incrementally and
checked for key and referential integrity, with reports over it.
"""
