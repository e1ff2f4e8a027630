"""Views of intermediate preprocessing results for manual inspection."""
