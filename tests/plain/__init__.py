"""Brute-force reference implementations in pure Python that share no code with the library."""
