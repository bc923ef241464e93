"""Operations that prepare a text corpus for training language models.

Every operator takes a DataFrame of documents (an id column and a text
column, named by arguments) and returns a DataFrame. Spark reads, partitions
and shuffles; numpy works on the bytes of whole texts inside each task.
"""
