"""The analysis plans: facts, customers, groups, offers, catalogue, checks."""
