"""A seven-message stream with hand-computed results.

The messages are made up for the tests. seq is the line number.
"""

GOLDEN_MESSAGES = [
    '{"transactionId":"t1","productId":"p1","productName":"speaker","productCategory":"audio","productPrice":50.0,"productQuantity":2,"productBrand":"b1","totalAmount":100.0,"currency":"USD","customerId":"c1","transactionDate":"2024-01-31T10:00:00.000","paymentMethod":"card"}',
    '{"transactionId":"t2","productId":"p2","productName":"scarf","productCategory":"fashion","productPrice":20.5,"productQuantity":1,"productBrand":"b2","totalAmount":20.5,"currency":"USD","customerId":"c2","transactionDate":"2024-01-31T12:00:00.500","paymentMethod":"card"}',
    '{"transactionId":"t3","productId":"p3","productName":"cable","productCategory":"audio","productPrice":16.0,"productQuantity":2,"productBrand":"b1","totalAmount":30.25,"currency":"GBP","customerId":"c3","transactionDate":"2024-01-31T12:00:00.500999","paymentMethod":"transfer"}',
    '{"transactionId":"t4","productId":"p4","productName":"radio","productCategory":"audio","productPrice":40.0,"productQuantity":1,"productBrand":"b1","totalAmount":40.0,"currency":"USD","customerId":"c1","transactionDate":1706745600000,"paymentMethod":"cash"}',
    '{"transactionId":"t2","productId":"p2","productName":"scarf","productCategory":"fashion","productPrice":25.0,"productQuantity":1,"productBrand":null,"totalAmount":25.0,"currency":"USD","customerId":"c2","transactionDate":"2024-01-31T23:30:00.000-02:00","paymentMethod":"card"}',
    '{"transactionId":"t5","productId":"p5","productName":"socks","productCategory":"fashion","productPrice":5.0,"productQuantity":2,"productBrand":"b2","totalAmount":10.0,"currency":"USD","customerId":"c4","transactionDate":"2023-12-31T23:59:59.999Z","paymentMethod":"cash"}',
    '{"transactionId":"t6","productId":"p6","productName":"tea","productCategory":"grocery","productPrice":5.0,"productQuantity":-1,"productBrand":"b3","totalAmount":-5.0,"currency":"USD","customerId":"c5","transactionDate":"2024-02-01T09:00:00.000","paymentMethod":"card"}',
]


def golden_messages(spark):
    rows = [(i + 1, m.encode()) for i, m in enumerate(GOLDEN_MESSAGES)]
    return spark.createDataFrame(rows, "seq long, value binary")
