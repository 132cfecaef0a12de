"""Composed plans: the bill graph job and the analyses built on its tables."""
