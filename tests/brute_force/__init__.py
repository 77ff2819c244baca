"""Brute-force reference implementations in pure Python, used to verify the Spark jobs' results."""
