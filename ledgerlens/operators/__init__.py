"""Distributed building blocks shared by the analyses."""
