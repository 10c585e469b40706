"""Jobs for a bank merger in which the records of data2 are migrated into data1.

*Extract* reads the actual migrated rows from the combined system, *transform* computes the
expected rows, and *reconcile* compares the two. A *rehearsal* runs all three.
"""
