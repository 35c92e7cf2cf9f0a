"""Operations of a training-data pipeline over tables of pages, documents and vectors."""
