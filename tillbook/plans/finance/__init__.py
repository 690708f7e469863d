"""Revenue, expenses and net profit."""
