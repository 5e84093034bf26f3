"""Column expressions for parsing raw text, building codes and safe arithmetic."""
