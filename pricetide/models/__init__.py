"""Models trained on the price history.

Spark computes features and training statistics over all rows. Only fitted parameters, whose
count is independent of the data size, are collected to the driver.
"""
