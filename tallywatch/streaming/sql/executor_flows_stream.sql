SELECT * FROM executor_flows
