"""Coupon-experiment analytics on Spark.

Every analysis is a lazy ``DataFrame -> DataFrame`` transformation over four
inputs: orders, consumer profiles, merchants and experiment assignments.
Tests, p-values and intervals are computed inside the JVM with built-in
functions, so nothing customer-sized ever reaches the Spark driver.
"""

TARGET = "target"
CONTROL = "control"
