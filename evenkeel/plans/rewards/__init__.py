"""Reward pipeline: miners hold slots in subnets and earn in proportion to their incentive."""
