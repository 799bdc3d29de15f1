"""A/B and A/A analysis of feed experiments.

The analyses build on the unit table from `units.compute_user_ctr`, which has one row per experiment group and user.
"""
