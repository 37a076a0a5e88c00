"""Stake analyses: entities own validators, each active over a half-open range of epochs."""
