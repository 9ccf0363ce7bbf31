"""Sales rules composed from operators: cleaning, staging merges, pricing, marts."""
