"""A synthetic CSV drop small enough for its reports to be verified by hand."""

CUSTOMERS_CSV = '''\
customer_id,first_name,last_name,email,address,city,country,join_date
c1,Ada,Stone,ada@example.com,"1 Elm St, Apt ""B""",Oslo,Norway,2021-01-05
c2,Bo,Reed,bo@example.com,2 Oak St,Lima,Peru,2022-02-06
c3,Cy,Lake,cy@example.com,3 Fir St,Pune,India,2022-03-07
c4,Di,Moss,di@example.com,4 Ash St,Cork,Ireland,2023-04-08
c5,Eli,Park,eli@example.com,5 Yew St,Kobe,Japan,2023-05-09
'''

ACCOUNTS_CSV = """\
account_id,customer_id,account_type,balance,open_date,status
a1,c1,Checking,20000.0,2021-02-01,Active
a2,c1,Savings,5000.0,2021-03-01,Closed
a3,c2,Investment,50000.0,2022-03-01,Active
a4,c3,Credit Card,100.5,2022-04-01,Active
a5,c5,Savings,60000.0,2023-06-01,Frozen
"""

TRANSACTIONS_HEADER = "transaction_id,account_id,transaction_type,amount,transaction_date,merchant_name,is_fraud\n"

TRANSACTIONS_CSV = f"""\
{TRANSACTIONS_HEADER}\
t1,a1,Deposit,100.0,2023-12-15T10:00:00.123456,"Acme, Inc",True
t2,a1,Payment,100.0,2023-12-15T23:59:59,"Acme, Inc",False
t3,a1,Fee,50.0,2024-03-01T00:00:00,,TRUE
t4,a4,Withdrawal,300.0,2024-02-29T23:59:59,,yes
t5,a4,Transfer,25.0,2024-03-10T12:00:00,,
t6,a3,Payment,150.75,2024-04-02T08:00:00,Bolt,False
"""


def write_drop(drop_dir, **overrides):
    """Write the three CSV files. Override an entity's content by keyword, or pass None to omit it."""
    defaults = {
        "customers": CUSTOMERS_CSV,
        "accounts": ACCOUNTS_CSV,
        "transactions": TRANSACTIONS_CSV,
    }
    drop_dir.mkdir(parents=True, exist_ok=True)
    for entity, text in (defaults | overrides).items():
        if text is not None:
            (drop_dir / f"{entity}.csv").write_bytes(text.encode())
    return str(drop_dir)
