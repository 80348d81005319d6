"""Hypothesis settings for the corpus operator tests."""

from hypothesis import settings

# The first call into Arrow loads its kernels, which takes longer than the default deadline.
settings.register_profile("untimed", deadline=None)
settings.load_profile("untimed")
