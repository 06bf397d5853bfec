"""Runnable jobs: each reads the lake, runs one report or mart and returns (or writes) its rows."""
