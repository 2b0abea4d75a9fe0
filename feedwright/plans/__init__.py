"""The retail pipeline composed from feedwright's operators."""
