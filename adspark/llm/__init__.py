"""Operators that prepare training text: cleaning, de-duplication, scanning, mixing and encoding."""
